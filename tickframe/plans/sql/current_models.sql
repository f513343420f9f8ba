-- current_models, stated in DuckDB SQL as a test oracle
-- with: _scan_cte
SELECT symbol, kind, model_id, trained_at, features, base_score, n_trees FROM cm
