-- scan_predictions, stated in DuckDB SQL as a test oracle
-- with: _scan_cte
SELECT symbol, file_name, row_no, pred_date, ret1, gap, ma7, ma14, atr, volchg, ret5, ret10, ma_spread_7_14, p_up, pred, target, predicted_close, actual_close FROM sp
