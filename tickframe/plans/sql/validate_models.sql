-- validate_models, stated in DuckDB SQL as a test oracle
WITH RECURSIVE nd AS (SELECT DISTINCT ON (model_id, tree_id, node_id) * FROM model_nodes),
reach(model_id, tree_id, node_id) AS (
  SELECT model_id, tree_id, node_id FROM nd WHERE node_id = 0
  UNION
  SELECT c.model_id, c.tree_id, c.node_id FROM reach r JOIN nd p USING (model_id, tree_id, node_id)
  JOIN nd c ON c.model_id = r.model_id AND c.tree_id = r.tree_id AND (c.node_id = p.left_id OR c.node_id = p.right_id)
),
probs AS (
  SELECT m.model_id, 'tree_count' AS problem, 1 AS count FROM fitted_models m
    WHERE (SELECT count(DISTINCT tree_id) FROM nd WHERE nd.model_id = m.model_id) <> m.n_trees
  UNION ALL
  SELECT model_id, 'no_root', count(*) FROM (SELECT model_id, tree_id FROM nd GROUP BY 1, 2 HAVING max(CASE WHEN node_id = 0 THEN 1 ELSE 0 END) = 0) GROUP BY 1
  UNION ALL
  SELECT p.model_id, 'dangling_child', count(*) FROM nd p WHERE
    (p.left_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM nd c WHERE c.model_id = p.model_id AND c.tree_id = p.tree_id AND c.node_id = p.left_id))
    OR (p.right_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM nd c WHERE c.model_id = p.model_id AND c.tree_id = p.tree_id AND c.node_id = p.right_id))
    GROUP BY 1
  UNION ALL
  SELECT model_id, 'bad_node', count(*) FROM nd WHERE NOT (
    (feature IS NOT NULL AND threshold IS NOT NULL AND default_left IS NOT NULL AND left_id IS NOT NULL AND right_id IS NOT NULL)
    OR (leaf_value IS NOT NULL AND feature IS NULL)) GROUP BY 1
  UNION ALL
  SELECT nd.model_id, 'unknown_feature', count(*) FROM nd JOIN fitted_models m USING (model_id)
    WHERE nd.feature IS NOT NULL AND NOT list_contains(m.features, nd.feature) GROUP BY 1
  UNION ALL
  SELECT nd.model_id, 'unreachable', count(*) FROM nd ANTI JOIN reach USING (model_id, tree_id, node_id) GROUP BY 1
  UNION ALL
  SELECT model_id, 'no_model', count(*) FROM nd WHERE model_id NOT IN (SELECT model_id FROM fitted_models) GROUP BY 1
)
SELECT model_id, problem, count::BIGINT AS count FROM probs WHERE count > 0
