-- rank_symbols, stated in DuckDB SQL as a test oracle
-- with: _scan_cte
SELECT lp.symbol, row_number() OVER (ORDER BY lp.p_up DESC NULLS LAST, lp.symbol) AS rank, lp.p_up, hm.acc, hm.auc, lp.predicted_close FROM lp JOIN hm USING (symbol) WHERE lp.symbol IN (SELECT symbol FROM fitted_models WHERE kind = 'direction')
