-- symbol_eligibility, stated in DuckDB SQL as a test oracle
-- with: _bars_cte
, syms AS (SELECT symbol FROM b UNION SELECT symbol FROM fitted_models),
br AS (SELECT symbol, count(*) AS n FROM b GROUP BY 1),
fr AS (SELECT symbol, count(*) AS n FROM ef GROUP BY 1),
x AS (SELECT syms.symbol, coalesce(br.n, 0) AS bar_rows, coalesce(fr.n, 0) AS feature_rows,
  EXISTS (SELECT 1 FROM fitted_models m WHERE m.symbol = syms.symbol AND kind = 'direction') AS has_d,
  EXISTS (SELECT 1 FROM fitted_models m WHERE m.symbol = syms.symbol AND kind = 'close') AS has_c
  FROM syms LEFT JOIN br USING (symbol) LEFT JOIN fr USING (symbol))
SELECT symbol, bar_rows, feature_rows, CASE WHEN NOT has_d OR NOT has_c THEN 'no_models' WHEN bar_rows < 20 THEN 'too_few_bars'
  WHEN feature_rows = 0 THEN 'no_feature_rows' ELSE 'ok' END AS status FROM x
