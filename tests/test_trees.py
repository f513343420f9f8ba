"""Walks through tree models, whole and damaged."""

import numpy as np
import pandas as pd

from tickframe import FEATURES
from tickframe.operators import trees

COLUMNS = ["tree_id", "node_id", "feature", "threshold", "default_left", "left_id", "right_id", "leaf_value"]


def model(*nodes):
    return trees.Ensemble(pd.DataFrame(nodes, columns=COLUMNS), 0.0)


def rows(*ret1):
    found = np.zeros((len(ret1), len(FEATURES)))
    found[:, FEATURES.index("ret1")] = ret1
    return found


def test_walk_is_as_long_as_the_deepest_branch():
    split = [(0, i, "ret1", float(i), True, 2 * i + 1, 2 * i + 2, None) for i in range(7)]
    leaves = [(0, i, None, None, None, None, None, float(i)) for i in range(7, 15)]
    found = model(*split, *leaves)
    assert found._depth == 3
    assert found.leaf_values(rows(-1.0, 9.0, np.nan)).ravel().tolist() == [7.0, 14.0, 7.0]


def test_damaged_branches_break_only_their_own_walks():
    # Made up for the test: a missing child, a circle and an unknown side for missing values.
    found = model(
        (0, 0, "ret1", 0.0, None, 1, 9, None), (0, 1, None, None, None, None, None, 5.0),
        (1, 0, "ret1", 0.0, False, 1, 0, None), (1, 1, None, None, None, None, None, 6.0),
    )
    np.testing.assert_array_equal(found.leaf_values(rows(-1.0, 1.0)), [[5.0, 6.0], [np.nan, np.nan]])
    found = model((0, 0, "ret1", 0.0, None, 1, 2, None), *[(0, i, None, None, None, None, None, float(i)) for i in (1, 2)])
    assert found.leaf_values(rows(np.nan))[0, 0] == 2.0 and np.isnan(found.leaf_values(rows(np.nan), strict=True)[0, 0])
