-- compare_model_versions, stated in DuckDB SQL as a test oracle
-- with: _scan_cte
, m AS (
  SELECT *, CAST(max(trained_at) OVER (PARTITION BY symbol, kind) AS DATE) AS newest FROM fitted_models
), r AS (
  SELECT row_number() OVER () AS k, m.model_id, m.kind, m.base_score, m.n_trees, sp.* EXCLUDE (symbol)
  FROM m JOIN sp ON sp.symbol = m.symbol AND sp.pred_date > m.newest
), nd AS (SELECT DISTINCT ON (model_id, tree_id, node_id) * FROM model_nodes
), leaves AS (
  WITH RECURSIVE walk(k, model_id, tree_id, node_id) AS (
    SELECT k, model_id, tree_id, 0 FROM r JOIN (SELECT DISTINCT model_id, tree_id FROM nd) USING (model_id)
    UNION ALL
    SELECT w.k, w.model_id, w.tree_id, CASE WHEN (v.val IS NULL AND n.default_left) OR v.val <= n.threshold THEN n.left_id ELSE n.right_id END
    FROM walk w JOIN nd n USING (model_id, tree_id, node_id) JOIN r USING (k),
    LATERAL (SELECT CASE n.feature WHEN 'ret1' THEN r.ret1 WHEN 'gap' THEN r.gap WHEN 'ma7' THEN r.ma7 WHEN 'ma14' THEN r.ma14
      WHEN 'atr' THEN r.atr WHEN 'volchg' THEN r.volchg WHEN 'ret5' THEN r.ret5 WHEN 'ret10' THEN r.ret10
      WHEN 'ma_spread_7_14' THEN r.ma_spread_7_14 END AS val) v
    WHERE n.feature IS NOT NULL
  )
  -- Without a leaf in every tree a row has no score.
  SELECT k, CASE WHEN count(leaf_value) = any_value(trees) THEN sum(leaf_value) END AS total
  FROM walk JOIN nd USING (model_id, tree_id, node_id) JOIN (SELECT model_id, count(DISTINCT tree_id) AS trees FROM nd GROUP BY ALL) USING (model_id)
  WHERE feature IS NULL GROUP BY k
), e AS (
  SELECT model_id, CASE kind
    WHEN 'direction' THEN (1 / (1 + exp(-base_score - total)) - target) ** 2
    WHEN 'close' THEN CASE WHEN actual_close > 0 THEN abs(base_score + total - actual_close) / actual_close END END AS error
  FROM r JOIN leaves USING (k)
), j AS (SELECT model_id, count(error) AS n, avg(error) AS error FROM e GROUP BY ALL)
SELECT model_id, symbol, kind, coalesce(n, 0) AS n, error,
  row_number() OVER (PARTITION BY symbol, kind ORDER BY round(error, 12) NULLS LAST, trained_at DESC, model_id DESC) = 1 AS chosen
FROM m LEFT JOIN j USING (model_id)
