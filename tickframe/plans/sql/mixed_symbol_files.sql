-- mixed_symbol_files, stated in DuckDB SQL as a test oracle
SELECT file_name, upper(trim(symbol)) AS symbol, count(*) AS rows, min(bar_date) AS first_date, max(bar_date) AS last_date
FROM price_bars
WHERE symbol IS NOT NULL AND trim(symbol) <> '' AND upper(trim(symbol)) <> upper(regexp_replace(file_name, '\.csv$', ''))
GROUP BY 1, 2
