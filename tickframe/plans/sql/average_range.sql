-- average_range, stated in DuckDB SQL as a test oracle
-- with: _bars_cte
SELECT symbol, seq, bar_date, atr FROM f
