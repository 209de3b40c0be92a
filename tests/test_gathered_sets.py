"""The sets of a graph made from links are gathered once, however often a ranking reads them."""

from kindred.operators.graph import links
from kindred.operators.graph.paths import TwoHopGraph
from tests import brute_force, samples
from tests.support import rows


def test_reading_the_tiles_does_not_gather_the_links_again(spark, capsys):
    lists = samples.generate_dirty_lists(46)
    tiles = TwoHopGraph.from_links(
        links.symmetric_links(samples.friend_lists(spark, lists))
    ).tiles
    tiles.explain()
    assert "collect_list" not in capsys.readouterr().out
    sets = [
        sorted(friends)
        for friends in brute_force.build_neighbour_sets(lists).values()
        if len(friends) > 1
    ]
    assert [friends for (friends,) in rows(tiles.select("lower"))] == sorted(sets)
