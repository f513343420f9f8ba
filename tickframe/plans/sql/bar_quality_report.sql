-- bar_quality_report, stated in DuckDB SQL as a test oracle
WITH b AS (
  SELECT *, CASE WHEN symbol IS NULL OR trim(symbol) = '' THEN NULL ELSE upper(trim(symbol)) END AS sym FROM price_bars
)
SELECT sym AS symbol, count(*) AS rows,
  count(*) - count(DISTINCT bar_date) AS dup_date_rows,
  count(*) - count(DISTINCT {'s': sym, 'd': bar_date, 'o': open, 'h': high, 'l': low, 'c': close, 'v': volume, 'a': adj_close}) AS repeated_rows,
  count(*) FILTER (WHERE close IS NULL OR NOT isfinite(close)) AS missing_close,
  count(*) FILTER (WHERE volume IS NULL OR NOT isfinite(volume)) AS missing_volume,
  count(*) FILTER (WHERE volume = 0) AS zero_volume,
  count(*) FILTER (WHERE isfinite(high) AND isfinite(low) AND high < low) AS bad_range,
  count(*) FILTER (WHERE (isfinite(open) AND open <= 0) OR (isfinite(high) AND high <= 0)
                      OR (isfinite(low) AND low <= 0) OR (isfinite(close) AND close <= 0)) AS non_positive_price,
  min(bar_date) AS first_date, max(bar_date) AS last_date, count(DISTINCT file_name) AS files
FROM b GROUP BY sym
