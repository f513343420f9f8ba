-- next_close_labels, stated in DuckDB SQL as a test oracle
-- with: _bars_cte
SELECT symbol, seq, bar_date, close, y_reg FROM nl WHERE y_reg IS NOT NULL
