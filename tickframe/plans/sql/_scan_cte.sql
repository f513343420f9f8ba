-- shared prefix: stored predictions with the symbol from the file name
WITH sp AS (
  SELECT upper(regexp_replace(regexp_replace(file_name, '^preds_', ''), '\.csv$', '')) AS symbol, file_name, row_no, pred_date,
    CASE WHEN isfinite(ret1) THEN ret1 END AS ret1, CASE WHEN isfinite(gap) THEN gap END AS gap,
    CASE WHEN isfinite(ma7) THEN ma7 END AS ma7, CASE WHEN isfinite(ma14) THEN ma14 END AS ma14,
    CASE WHEN isfinite(atr) THEN atr END AS atr, CASE WHEN isfinite(volchg) THEN volchg END AS volchg,
    CASE WHEN isfinite(ret5) THEN ret5 END AS ret5, CASE WHEN isfinite(ret10) THEN ret10 END AS ret10,
    CASE WHEN isfinite(ma_spread_7_14) THEN ma_spread_7_14 END AS ma_spread_7_14,
    CASE WHEN isfinite(p_up) THEN p_up END AS p_up, pred, target,
    CASE WHEN isfinite(predicted_close) THEN predicted_close END AS predicted_close,
    CASE WHEN isfinite(actual_close) THEN actual_close END AS actual_close
  FROM held_out_predictions
), cm AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, kind ORDER BY trained_at DESC, model_id DESC) AS rn FROM fitted_models
  ) WHERE rn = 1
), lp AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY pred_date DESC, row_no DESC, file_name DESC) AS rn FROM sp
  ) WHERE rn = 1
), hm0 AS (
  SELECT symbol, count(*) AS n, count(*) FILTER (WHERE target = 1) AS positives, count(*) FILTER (WHERE target = 0) AS negs,
    avg(CASE WHEN pred = target THEN 1.0 ELSE 0.0 END) AS acc0, count(*) FILTER (WHERE p_up IS NULL) AS null_scores
  FROM sp GROUP BY symbol
), pairs AS (
  SELECT p.symbol, avg(CASE WHEN p.p_up > q.p_up THEN 1.0 WHEN p.p_up = q.p_up THEN 0.5 ELSE 0.0 END) AS auc0
  FROM sp p JOIN sp q ON p.symbol = q.symbol AND p.target = 1 AND q.target = 0 GROUP BY p.symbol
), hm AS (
  SELECT hm0.symbol, n, positives,
    CASE WHEN positives > 0 AND negs > 0 THEN acc0 ELSE 0.5 END AS acc,
    CASE WHEN positives > 0 AND negs > 0 AND null_scores = 0 THEN auc0 ELSE 0.5 END AS auc
  FROM hm0 LEFT JOIN pairs USING (symbol)
), fv AS (
  SELECT sp.symbol, sp.row_no, sp.pred_date, u.feature, u.value FROM sp JOIN cm ON cm.symbol = sp.symbol AND cm.kind = 'direction',
  LATERAL (SELECT * FROM (VALUES ('ret1', sp.ret1), ('gap', sp.gap), ('ma7', sp.ma7), ('ma14', sp.ma14), ('atr', sp.atr),
     ('volchg', sp.volchg), ('ret5', sp.ret5), ('ret10', sp.ret10), ('ma_spread_7_14', sp.ma_spread_7_14)) t(feature, value)) u
  WHERE list_contains(cm.features, u.feature)
)
