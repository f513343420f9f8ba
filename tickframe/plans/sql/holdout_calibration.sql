-- holdout_calibration, stated in DuckDB SQL as a test oracle
-- with: _scan_cte
, ranked AS (
  SELECT symbol, p_up, target,
    1 + (10 * (rank() OVER (PARTITION BY symbol ORDER BY p_up) - 1)) // count(*) OVER (PARTITION BY symbol) AS decile
  FROM sp WHERE isfinite(p_up)
)
SELECT symbol, CAST(decile AS INTEGER) AS decile, count(*) AS rows, avg(p_up) AS mean_p_up, avg(target) AS up_rate
FROM ranked GROUP BY symbol, decile
