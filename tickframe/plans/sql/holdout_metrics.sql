-- holdout_metrics, stated in DuckDB SQL as a test oracle
-- with: _scan_cte
SELECT symbol, n, positives, acc, auc FROM hm
