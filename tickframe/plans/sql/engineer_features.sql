-- engineer_features, stated in DuckDB SQL as a test oracle
-- with: _bars_cte
SELECT * FROM ef
