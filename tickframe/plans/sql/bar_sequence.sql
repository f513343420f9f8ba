-- bar_sequence, stated in DuckDB SQL as a test oracle
-- with: _bars_cte
SELECT symbol, seq, bar_date, open, high, low, close, volume, file_name, loaded_at FROM s
