"""Pair scores are counted where the blocks of lists arrive."""

import math

from kindred.operators.graph import pairs
from tests import samples
from tests.support import rows, shuffled_megabytes


def test_blocks_of_lists_are_shuffled_and_no_pairs(spark):
    members = 1200
    with shuffled_megabytes(spark) as shuffled:
        scores = pairs.pair_scores(
            samples.friend_lists(spark, [(-1, list(range(members)))])
        )
        totals = scores.selectExpr(
            "count_if(mutual_friends = 0)", "sum(mutual_friends)"
        ).first()
    assert tuple(totals) == (members + 1, math.comb(members, 2))
    assert shuffled[0] * 1e6 < 3 * math.comb(members, 2)
