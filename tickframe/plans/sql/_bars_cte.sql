-- shared prefix: normalised, sequenced bars with finite-or-null values
WITH b AS (
  SELECT upper(trim(symbol)) AS symbol, bar_date, open, high, low, close, volume, file_name, loaded_at
  FROM price_bars
  WHERE symbol IS NOT NULL AND trim(symbol) <> ''
), s AS (
  SELECT *,
    row_number() OVER w AS seq,
    CASE WHEN isfinite(open) THEN open END AS o_f,
    CASE WHEN isfinite(high) THEN high END AS h_f,
    CASE WHEN isfinite(low) THEN low END AS l_f,
    CASE WHEN isfinite(close) THEN close END AS c_f,
    CASE WHEN isfinite(volume) THEN volume END AS v_f
  FROM b
  WINDOW w AS (PARTITION BY symbol ORDER BY bar_date, close NULLS FIRST, open NULLS FIRST, high NULLS FIRST,
               low NULLS FIRST, volume NULLS FIRST, file_name NULLS FIRST, loaded_at NULLS FIRST)
), c AS (
  SELECT *,
    last_value(c_f IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cc,
    last_value(v_f IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vc,
    CASE WHEN isfinite(h_f - l_f) THEN h_f - l_f END AS rng
  FROM s
), f0 AS (
  SELECT *,
    cc / NULLIF(lag(cc, 1) OVER w, 0) - 1 AS ret1_raw,
    cc / NULLIF(lag(cc, 5) OVER w, 0) - 1 AS ret5_raw,
    cc / NULLIF(lag(cc, 10) OVER w, 0) - 1 AS ret10_raw,
    vc / NULLIF(lag(vc, 1) OVER w, 0) - 1 AS volchg_raw,
    (o_f - lag(c_f, 1) OVER w) / NULLIF(lag(c_f, 1) OVER w, 0) AS gap_raw,
    CASE WHEN count(c_f) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
         THEN avg(c_f) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS ma7,
    CASE WHEN count(c_f) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14
         THEN avg(c_f) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS ma14,
    CASE WHEN count(rng) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
         THEN avg(rng) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS atr,
    lead(c_f, 1) OVER w AS next_close
  FROM c
  WINDOW w AS (PARTITION BY symbol ORDER BY seq)
), f AS (
  SELECT *,
    CASE WHEN isfinite(ret1_raw) THEN ret1_raw END AS ret1,
    CASE WHEN isfinite(ret5_raw) THEN ret5_raw END AS ret5,
    CASE WHEN isfinite(ret10_raw) THEN ret10_raw END AS ret10,
    CASE WHEN isfinite(volchg_raw) THEN volchg_raw END AS volchg,
    CASE WHEN isfinite(gap_raw) THEN gap_raw END AS gap,
    CASE WHEN isfinite((ma7 - ma14) / NULLIF(ma14, 0)) THEN (ma7 - ma14) / NULLIF(ma14, 0) END AS ma_spread_7_14,
    CASE WHEN next_close > c_f THEN 1 ELSE 0 END AS target
  FROM f0
), ef AS (
  SELECT symbol, seq, bar_date, o_f AS open, h_f AS high, l_f AS low, c_f AS close, v_f AS volume,
         ret1, gap, ma7, ma14, atr, volchg, ret5, ret10, ma_spread_7_14, target
  FROM f
  WHERE ret1 IS NOT NULL AND gap IS NOT NULL AND ma7 IS NOT NULL AND ma14 IS NOT NULL AND atr IS NOT NULL
    AND volchg IS NOT NULL AND ret5 IS NOT NULL AND ret10 IS NOT NULL AND ma_spread_7_14 IS NOT NULL
), nl AS (
  SELECT *, lead(close) OVER (PARTITION BY symbol ORDER BY seq) AS y_reg FROM ef
), lab AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY seq) AS position,
         count(*) OVER (PARTITION BY symbol) AS n_lab
  FROM nl WHERE y_reg IS NOT NULL
), split AS (
  SELECT *, position <= floor(n_lab * 0.7::DOUBLE) AS is_train FROM lab
)
