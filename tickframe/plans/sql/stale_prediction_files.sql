-- stale_prediction_files, stated in DuckDB SQL as a test oracle
-- with: _scan_cte
, f AS (SELECT file_name, any_value(symbol) AS symbol, count(*) AS rows, max(pred_date) AS last_pred_date FROM sp GROUP BY file_name),
lb AS (SELECT upper(trim(symbol)) AS symbol, max(bar_date) AS lb FROM price_bars WHERE symbol IS NOT NULL AND trim(symbol) <> '' GROUP BY 1),
r AS (SELECT f.*, CASE
  WHEN f.symbol NOT IN (SELECT symbol FROM fitted_models WHERE kind = 'direction') THEN 'no_model'
  WHEN lb.lb IS NULL THEN 'no_bars'
  WHEN f.last_pred_date > lb.lb THEN 'ahead_of_bars' END AS reason
  FROM f LEFT JOIN lb USING (symbol))
SELECT file_name, symbol, rows, last_pred_date, reason FROM r WHERE reason IS NOT NULL
