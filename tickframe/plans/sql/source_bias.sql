-- source_bias, stated in DuckDB SQL as a test oracle
WITH said AS (
  SELECT DISTINCT ON (file_name, s, bar_date) file_name, upper(trim(symbol)) AS s, bar_date, close
  FROM price_bars
  WHERE trim(symbol) <> '' AND close > 0 AND isfinite(close)
  ORDER BY file_name, s, bar_date, loaded_at DESC NULLS LAST, close DESC
), days AS (
  SELECT s, bar_date, median(close) AS consensus FROM said GROUP BY ALL HAVING count(*) >= 3
), off AS (
  SELECT file_name, s AS symbol, close / consensus - 1 AS off
  FROM said JOIN days USING (s) WHERE said.bar_date IS NOT DISTINCT FROM days.bar_date
)
SELECT file_name, symbol, count(*) AS compared, median(off) AS bias, max(abs(off)) AS max_deviation FROM off GROUP BY ALL
