-- feature_importance, stated in DuckDB SQL as a test oracle
-- with: _scan_cte
, nd AS (SELECT DISTINCT ON (model_id, tree_id, node_id) * FROM model_nodes),
lf AS (SELECT DISTINCT cm.symbol, cm.model_id, unnest(cm.features) AS feature FROM cm WHERE kind = 'direction'),
u AS (SELECT model_id, feature, count(*) AS c, sum(gain) AS g FROM nd WHERE feature IS NOT NULL GROUP BY 1, 2),
j AS (SELECT lf.symbol, lf.model_id, lf.feature, coalesce(u.c, 0) AS split_count, coalesce(u.g, 0.0) AS total_gain
      FROM lf LEFT JOIN u ON u.model_id = lf.model_id AND u.feature = lf.feature),
r AS (SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY split_count DESC, total_gain DESC, feature) AS rank FROM j)
SELECT symbol, model_id, feature, split_count, total_gain, rank FROM r WHERE rank <= 15
