-- dedupe_bars, stated in DuckDB SQL as a test oracle
SELECT symbol, bar_date, open, high, low, close, volume, loaded_at, copies FROM (
  SELECT upper(trim(symbol)) AS symbol, bar_date, open, high, low, close, volume, loaded_at,
    count(*) OVER (PARTITION BY upper(trim(symbol)), bar_date) AS copies,
    row_number() OVER (PARTITION BY upper(trim(symbol)), bar_date ORDER BY loaded_at DESC NULLS LAST,
      close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM price_bars WHERE symbol IS NOT NULL AND trim(symbol) <> ''
) WHERE rn = 1
