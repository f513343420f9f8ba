-- last_known_dates, stated in DuckDB SQL as a test oracle
-- with: _bars_cte
-- with: _scan_cte
, a AS (SELECT symbol, max(bar_date) AS last_feature_date FROM ef GROUP BY 1),
p AS (SELECT symbol, max(pred_date) AS last_prediction_date FROM sp GROUP BY 1),
lb AS (SELECT symbol, max(bar_date) AS last_bar_date FROM b GROUP BY 1),
syms AS (SELECT symbol FROM a UNION SELECT symbol FROM p)
SELECT syms.symbol, a.last_feature_date, lb.last_bar_date, p.last_prediction_date
FROM syms LEFT JOIN a USING (symbol) LEFT JOIN p USING (symbol) LEFT JOIN lb USING (symbol)
