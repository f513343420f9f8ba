-- symbol_variants, stated in DuckDB SQL as a test oracle
SELECT upper(trim(symbol)) AS symbol, list_sort(list_distinct(list(symbol))) AS variants, count(*) AS rows
FROM price_bars WHERE symbol IS NOT NULL AND trim(symbol) <> ''
GROUP BY 1 HAVING count(DISTINCT symbol) >= 2
