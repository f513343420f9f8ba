-- symbols_with_features, stated in DuckDB SQL as a test oracle
-- with: _bars_cte
SELECT symbol, count(*) AS feature_rows FROM ef GROUP BY symbol
