-- calendar_gaps, stated in DuckDB SQL as a test oracle
WITH d AS (
  SELECT DISTINCT upper(trim(symbol)) AS symbol, bar_date FROM price_bars WHERE symbol IS NOT NULL AND trim(symbol) <> ''
), n AS (
  SELECT symbol, bar_date, lead(bar_date) OVER (PARTITION BY symbol ORDER BY bar_date) AS gap_end FROM d
)
SELECT symbol, bar_date AS gap_start, gap_end,
  (SELECT count(*) FROM range(bar_date + 1, gap_end, INTERVAL 1 DAY) t(x) WHERE isodow(x) <= 5)::INTEGER AS missing_weekdays
FROM n WHERE gap_end - bar_date > 4
