-- ranking_backtest, stated in DuckDB SQL as a test oracle
WITH daily AS (
  SELECT *, lead(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS next_close FROM (
    SELECT upper(trim(symbol)) AS symbol, bar_date, close, row_number() OVER (
      PARTITION BY upper(trim(symbol)), bar_date ORDER BY loaded_at DESC NULLS LAST, close DESC NULLS LAST) AS rn
    FROM price_bars WHERE trim(symbol) <> ''
  ) WHERE rn = 1
), stored AS (
  SELECT pred_date, upper(regexp_replace(regexp_replace(file_name, '^preds_', ''), '\.csv$', '')) AS symbol,
    CASE WHEN isfinite(p_up) THEN p_up END AS p_up,
    row_number() OVER (PARTITION BY pred_date, upper(regexp_replace(regexp_replace(file_name, '^preds_', ''), '\.csv$', ''))
      ORDER BY row_no DESC, file_name DESC) AS rn
  FROM held_out_predictions
), ranked AS (
  SELECT pred_date, next_close / close - 1 AS gain,
    row_number() OVER (PARTITION BY pred_date ORDER BY p_up DESC NULLS LAST, stored.symbol) AS place
  FROM stored JOIN daily ON daily.symbol = stored.symbol AND bar_date = pred_date
  WHERE stored.rn = 1 AND isfinite(close) AND close > 0 AND isfinite(next_close) AND next_close > 0
)
SELECT pred_date, count(*) AS symbols, avg(gain) FILTER (WHERE place <= 5) AS top_return, avg(gain) AS all_return
FROM ranked GROUP BY pred_date
