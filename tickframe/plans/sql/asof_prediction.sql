-- asof_prediction, stated in DuckDB SQL as a test oracle
-- with: _scan_cte
, rq AS (
  SELECT request_id, symbol AS req_symbol,
    CASE WHEN regexp_matches(trim(query_date), '^\d{4}-\d{2}-\d{2}( 00:00:00)?$')
         THEN try_strptime(substr(trim(query_date), 1, 10), '%Y-%m-%d')::DATE END AS d
  FROM date_queries
), syms AS (SELECT DISTINCT symbol FROM sp),
rpairs AS (
  SELECT rq.request_id, s.symbol, rq.d FROM rq JOIN syms s ON (rq.req_symbol IS NULL OR upper(rq.req_symbol) = s.symbol)
  WHERE rq.d IS NOT NULL
), ranked AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, pred_date ORDER BY row_no DESC) AS rk FROM sp) WHERE rk = 1
)
SELECT p.request_id, p.symbol, r.pred_date AS date, r.p_up, r.pred, r.predicted_close, r.actual_close
FROM rpairs p ASOF JOIN ranked r ON p.symbol = r.symbol AND p.d >= r.pred_date
