"""The steps between two saves of the influence scores share one shuffle of the links."""

import re

from kindred.operators.graph import influence
from tests import samples
from tests.failures import LARGE_INPUT_CONF, configured
from tests.support import rows


def test_all_steps_but_one_reuse_the_shuffled_links(spark, monkeypatch, capsys):
    save = influence.measured

    def explained(table):
        if "gain" in table.columns:
            table.explain()
        return save(table)

    monkeypatch.setattr(influence, "measured", explained)
    with configured(spark, LARGE_INPUT_CONF | {"spark.sql.adaptive.enabled": "false"}):
        found = rows(
            influence.score_influence(
                samples.friend_lists(spark, [(1, [2]), (2, [1])]), damping=0.1
            )
        )
    assert found == [(1, 1, 0.5), (2, 1, 0.5)]
    assert (
        len(re.findall(r"ReusedExchange \[[^]]*share", capsys.readouterr().out))
        == influence.ITERATIONS_PER_CHECKPOINT - 1
    )
