-- bar_returns, stated in DuckDB SQL as a test oracle
-- with: _bars_cte
SELECT symbol, seq, bar_date, ret1, ret5, ret10, gap FROM f
