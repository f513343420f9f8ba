"""Laws of the per-symbol booster and the grouped training pass."""

import time

import numpy as np
import pandas as pd
import pytest

from tickframe import FEATURES
from tickframe.operators.trees import Ensemble
from tickframe.plans import bars, stored
from tickframe.sources import sinks


def _ensemble(trees, feats, base):
    rows = []
    for t, tree in enumerate(trees):
        for nd in tree:
            split = "feature_pos" in nd
            rows.append(
                dict(tree_id=t, node_id=nd["node_id"], feature=feats[nd["feature_pos"]] if split else None,
                     threshold=nd.get("threshold"), default_left=True if split else None,
                     left_id=nd.get("left_id"), right_id=nd.get("right_id"), leaf_value=nd.get("leaf_value"))
            )
    return Ensemble(pd.DataFrame(rows), base)


def _planted(n, seed):
    # made-up feature rows: the next direction is the opposite of the sign of ret5
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, len(FEATURES)))
    y = (X[:, FEATURES.index("ret5")] < 0).astype(float)
    return X, y


def _auc(p, y):
    pos, neg = p[y == 1], p[y == 0]
    return float(((pos[:, None] > neg[None, :]) + 0.5 * (pos[:, None] == neg[None, :])).mean())


def _training_rows(spark, closes):
    """Made-up training rows: symbol -> its first close."""
    X, y = _planted(40, 8)
    rows = [
        (symbol, i, list(FEATURES), *map(float, X[i]), int(y[i]), close + i, True)
        for symbol, close in closes.items()
        for i in range(40)
    ]
    fields = ", ".join(f"{f} double" for f in FEATURES)
    return spark.createDataFrame(
        rows, f"symbol string, seq long, kept array<string>, {fields}, target int, y_reg double, is_train boolean"
    )


def test_a_stopped_job_keeps_what_finished_tasks_wrote(spark, tmp_path):
    path = str(tmp_path / "rows")

    def work(batches):
        for batch in batches:
            if (batch["id"] == 5).any():
                time.sleep(8)
                raise MemoryError
            yield batch

    rows = spark.range(6).repartitionByRange(6, "id").mapInPandas(work, "id long")
    with pytest.raises(Exception, match="MemoryError"):
        sinks.append_as_finished(rows, path)
    kept = {r.id for r in spark.read.schema("id long").parquet(path).collect()}
    assert len(kept) >= 4 and 5 not in kept
