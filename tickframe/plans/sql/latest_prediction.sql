-- latest_prediction, stated in DuckDB SQL as a test oracle
-- with: _scan_cte
SELECT symbol, pred_date, row_no, p_up, pred, target, predicted_close, actual_close FROM lp
