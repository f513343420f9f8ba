-- rescore_stored_predictions, stated in DuckDB SQL as a test oracle
-- with: _scan_cte
, nd AS (SELECT DISTINCT ON (model_id, tree_id, node_id) * FROM model_nodes),
mm AS (SELECT symbol, kind, model_id, base_score FROM cm),
sr AS (SELECT symbol, file_name || '#' || row_no AS k, ret1, gap, ma7, ma14, atr, volchg, ret5, ret10, ma_spread_7_14 FROM sp),
raw AS (
  SELECT * FROM (
    WITH RECURSIVE walk(symbol, kind, model_id, k, tree_id, node_id, steps) AS (
      SELECT r.symbol, m.kind, m.model_id, r.k, t.tree_id, 0, 0
      FROM sr r JOIN mm m USING (symbol) JOIN (SELECT DISTINCT model_id, tree_id FROM nd) t USING (model_id)
      UNION ALL
      SELECT w.symbol, w.kind, w.model_id, w.k, w.tree_id,
        CASE WHEN v.val IS NULL THEN (CASE WHEN n.default_left THEN n.left_id ELSE n.right_id END)
             WHEN v.val <= n.threshold THEN n.left_id ELSE n.right_id END,
        w.steps + 1
      FROM walk w
      JOIN nd n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
      JOIN sr r ON r.symbol = w.symbol AND r.k = w.k,
      LATERAL (SELECT CASE n.feature WHEN 'ret1' THEN r.ret1 WHEN 'gap' THEN r.gap WHEN 'ma7' THEN r.ma7 WHEN 'ma14' THEN r.ma14
        WHEN 'atr' THEN r.atr WHEN 'volchg' THEN r.volchg WHEN 'ret5' THEN r.ret5 WHEN 'ret10' THEN r.ret10
        WHEN 'ma_spread_7_14' THEN r.ma_spread_7_14 END AS val) v
      WHERE n.feature IS NOT NULL AND w.steps < 1000
    )
    SELECT w.symbol, w.kind, w.k,
      CASE WHEN count(n.leaf_value) = any_value(t.trees) THEN any_value(m.base_score) + sum(n.leaf_value) END AS raw
    FROM walk w JOIN mm m ON m.model_id = w.model_id
    JOIN (SELECT model_id, count(DISTINCT tree_id) AS trees FROM nd GROUP BY 1) t ON t.model_id = w.model_id
    LEFT JOIN nd n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id AND n.feature IS NULL
    GROUP BY w.symbol, w.kind, w.k
  )
), sc AS (
  SELECT symbol, k,
    max(CASE WHEN kind = 'direction' THEN 1.0 / (1.0 + exp(-raw)) END) AS p_up,
    max(CASE WHEN kind = 'close' THEN raw END) AS predicted_close
  FROM raw GROUP BY symbol, k
)
SELECT sp.file_name, sp.row_no, sp.symbol, sp.pred_date, sp.p_up AS stored_p_up, sc.p_up AS new_p_up, sp.predicted_close AS stored_close, sc.predicted_close AS new_close, (sp.p_up > 0.5) <> (sc.p_up > 0.5) AS flipped FROM sp JOIN sc ON sc.symbol = sp.symbol AND sc.k = sp.file_name || '#' || sp.row_no WHERE sp.symbol IN (SELECT symbol FROM cm WHERE kind = 'direction')
