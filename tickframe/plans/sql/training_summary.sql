-- training_summary, stated in DuckDB SQL as a test oracle
-- with: _bars_cte
-- with: _scan_cte
, k AS (
  SELECT symbol, list_filter([
    CASE WHEN var_samp(ret1) > 1e-12 THEN 'ret1' END, CASE WHEN var_samp(gap) > 1e-12 THEN 'gap' END,
    CASE WHEN var_samp(ma7) > 1e-12 THEN 'ma7' END, CASE WHEN var_samp(ma14) > 1e-12 THEN 'ma14' END,
    CASE WHEN var_samp(atr) > 1e-12 THEN 'atr' END, CASE WHEN var_samp(volchg) > 1e-12 THEN 'volchg' END,
    CASE WHEN var_samp(ret5) > 1e-12 THEN 'ret5' END, CASE WHEN var_samp(ret10) > 1e-12 THEN 'ret10' END,
    CASE WHEN var_samp(ma_spread_7_14) > 1e-12 THEN 'ma_spread_7_14' END], lambda x: x IS NOT NULL) AS f
  FROM ef GROUP BY symbol
), t AS (
  SELECT symbol, count(*) AS rows, count(*) FILTER (WHERE is_train) AS train_rows, count(*) FILTER (WHERE NOT is_train) AS test_rows
  FROM split GROUP BY symbol
)
SELECT t.symbol, t.rows, t.train_rows, t.test_rows,
  CASE WHEN len(k.f) > 0 THEN k.f ELSE ['ret1','gap','ma7','ma14','atr','volchg','ret5','ret10','ma_spread_7_14'] END AS features,
  hm.acc, hm.auc
FROM t JOIN k USING (symbol) LEFT JOIN hm USING (symbol)
