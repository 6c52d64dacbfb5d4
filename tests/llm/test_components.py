"""Tests for local and distributed connected components."""

import random

import numpy as np

from fadeout.functions.frames import create_report_df
from fadeout.llm.components import LinkCounter, connected_components
from fadeout.operators import skew


def test_link_counter_counts_duplicates_and_merges_transitive_links():
    counter = LinkCounter(np.array([10, 11, 12, 13, 14]), np.array([1, 5, 1, 1, 1]))
    counter.add(np.array([3, 1]), np.array([2, 0]))
    counter.add(np.array([1]), np.array([2]))
    assert counter.table().to_pydict() == {
        "node": [10, 11, 12, 13],
        "links": [5, 2, 6, 1],
        "root": [10] * 4,
    }


def test_permuted_path_and_salted_hub_each_form_one_component(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    path = random.Random(1).sample(range(24), 24)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 160)),
        (7000, 7000),
        (999, 100),
    ]
    roots = dict(
        connected_components(
            create_report_df(spark, edges, "a long, b long").repartition(4)
        ).collect()
    )
    assert roots == dict.fromkeys(path, 0) | dict.fromkeys([999, *range(100, 160)], 100)
