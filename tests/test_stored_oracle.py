"""Jobs over stored predictions and models against their DuckDB statements."""

import pytest

from tickframe.plans import stored
from tickframe.plans.oracles import oracle

from compare import assert_same, duck

CASES = {
    "scan_predictions": ["file_name", "row_no"],
    "latest_prediction": ["symbol"],
    "holdout_metrics": ["symbol"],
    "rank_symbols": ["symbol"],
    "current_models": ["symbol", "kind"],
    "feature_importance": ["symbol", "model_id", "feature"],
    "feature_quantiles": ["symbol", "feature"],
    "quantile_bins": ["symbol", "row_no", "feature", "pred_date"],
    "stale_prediction_files": ["file_name"],
    "validate_models": ["model_id", "problem"],
    "holdout_calibration": ["symbol", "decile"],
    "ranking_backtest": ["pred_date"],
    "training_summary": ["symbol"],
    "last_known_dates": ["symbol"],
    "symbol_eligibility": ["symbol"],
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_oracle(spark, request, name, scale):
    root = request.getfixturevalue(scale)
    got = getattr(stored, name)(spark, root)
    expected = duck(root, oracle(name))
    assert_same(got, expected, CASES[name])
