-- feature_quantiles, stated in DuckDB SQL as a test oracle
-- with: _scan_cte
SELECT symbol, feature, count(value) AS n, quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.99) AS p99 FROM fv GROUP BY symbol, feature
