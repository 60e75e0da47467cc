"""Connected components in one task and across several."""

import random

import pytest

from harvestline.llm import components


@pytest.mark.parametrize("task_links", [1000, 40])
def test_components_of_chains_hubs_and_cycles(spark, monkeypatch, task_links):
    monkeypatch.setattr(components, "TASK_LINKS", task_links)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 240)]
    links += [(300, 301), (301, 302), (302, 300), (5, 5), (300, 301)]
    random.Random(1).shuffle(links)
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 240)]} | {i: 300 for i in (300, 301, 302)}
    assert sorted(map(tuple, found.collect())) == sorted(want.items())
