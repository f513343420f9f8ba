-- invalid_bars, stated in DuckDB SQL as a test oracle
SELECT * FROM (
  SELECT file_name, symbol, bar_date, open, high, low, close, volume, adj_close, loaded_at,
    list_filter([
      CASE WHEN symbol IS NULL OR trim(symbol) = '' THEN 'no_symbol' END,
      CASE WHEN close IS NULL OR NOT isfinite(close) THEN 'missing_close' END,
      CASE WHEN open IS NULL OR NOT isfinite(open) OR high IS NULL OR NOT isfinite(high) OR low IS NULL OR NOT isfinite(low) THEN 'missing_price' END,
      CASE WHEN isfinite(high) AND isfinite(low) AND high < low THEN 'bad_range' END,
      CASE WHEN (isfinite(open) AND open <= 0) OR (isfinite(high) AND high <= 0) OR (isfinite(low) AND low <= 0) OR (isfinite(close) AND close <= 0) THEN 'non_positive' END,
      CASE WHEN volume IS NULL OR NOT isfinite(volume) THEN 'missing_volume' END,
      CASE WHEN volume < 0 THEN 'negative_volume' END], lambda x: x IS NOT NULL) AS reasons
  FROM price_bars
) WHERE len(reasons) > 0
