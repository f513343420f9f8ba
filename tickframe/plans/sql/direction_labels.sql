-- direction_labels, stated in DuckDB SQL as a test oracle
-- with: _bars_cte
SELECT symbol, seq, bar_date, c_f AS close, next_close, target FROM f
