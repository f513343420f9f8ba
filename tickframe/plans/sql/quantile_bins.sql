-- quantile_bins with k = 4, stated in DuckDB SQL as a test oracle
-- with: _scan_cte
, e AS (SELECT symbol, feature, quantile_cont(value, [0.25, 0.5, 0.75]) AS edges FROM fv GROUP BY 1, 2)
SELECT fv.symbol, fv.row_no, fv.pred_date, fv.feature, fv.value,
  CASE WHEN fv.value IS NOT NULL THEN len(list_filter(coalesce(e.edges, []), lambda x: x < fv.value)) END::INTEGER AS bin
FROM fv JOIN e USING (symbol, feature)
