-- explain_request_status, stated in DuckDB SQL as a test oracle
-- with: _scan_cte
SELECT request_id, method, upper(symbol) AS symbol_norm,
  CASE WHEN method NOT IN ('lime', 'anchors', 'dice', 'ebm') THEN 'unknown_method'
       WHEN upper(symbol) NOT IN (SELECT symbol FROM fitted_models WHERE kind = 'direction') THEN 'no_model'
       WHEN upper(symbol) NOT IN (SELECT symbol FROM sp) THEN 'no_rows'
       ELSE 'ok' END AS status,
  CASE WHEN method = 'dice' THEN coalesce(total_cfs, 3) END::INTEGER AS total_cfs,
  CASE WHEN method = 'dice' THEN coalesce(desired_class, 1) END::INTEGER AS desired_class
FROM explain_requests
