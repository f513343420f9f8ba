"""Physical plan shape of the series jobs: one shuffle, no Python step,
and only the needed columns read."""

from tickframe.plans import bars


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_features_need_one_exchange_and_no_python(spark, sf001):
    plan = _plan(bars.engineer_features(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "adj_close" not in plan.split("ReadSchema:")[-1].split("\n")[0]


def test_training_frame_reuses_the_feature_shuffle(spark, sf001):
    plan = _plan(bars.training_frame(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Sort [") == 1


def test_scoring_uses_a_batched_cogroup(spark, sf001):
    from tickframe.plans import scoring

    plan = _plan(scoring.score_direction(spark, sf001))
    assert "FlatMapCoGroupsInPandas" in plan
    assert "BatchEvalPython" not in plan
