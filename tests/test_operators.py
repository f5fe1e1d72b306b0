"""Tests comparing the generic DataFrame operators with brute-force reference implementations."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import desc, desc_nulls_last

from daybook.operators.asof import BucketedCalendar, as_of_join
from daybook.operators.hierarchy import flatten_hierarchy
from daybook.operators.ranking import top_k, top_k_with_remainder
from daybook.operators.running import forward_fill_months, with_running_total
from tests.comparing import assert_same_rows, settings

START = date(2024, 1, 1)


@pytest.mark.parametrize("backfill", [False, True])
@pytest.mark.parametrize(
    "calendar",
    [
        BucketedCalendar(START, date(2024, 3, 1), 7),
        BucketedCalendar(START, START, 1),
        BucketedCalendar(date(1990, 1, 1), date(1980, 1, 1), 30),
    ],
)
def test_as_of_join_matches_reference_for_any_calendar(spark, calendar, backfill):
    rng = random.Random(1)
    days = [
        date(1, 1, 1),
        date(9999, 12, 31),
        *(START + timedelta(days=n) for n in range(-40, 100)),
    ]
    series = [
        (key, day, rng.random())
        for key, n in (("a", 40), ("b", 1))
        for day in rng.sample(days[2:], n)
    ]
    series += [("c", days[0], 1.0), ("c", days[1], 2.0)]
    facts = [
        (key, day) for key in ("a", "b", "c", "unknown", None) for day in (*days, None)
    ]

    def get_value_as_of(key, day):
        history = sorted(row[1:] for row in series if row[0] == key and day)
        candidates = [row for row in history if row[0] <= day] or history[
            : int(backfill)
        ]
        return candidates[-1][1] if candidates else None

    joined_df = as_of_join(
        spark.createDataFrame(facts, "key string, day date"),
        spark.createDataFrame(series, "key string, seen date, value double"),
        ["key"],
        "day",
        "seen",
        calendar,
        backfill=backfill,
    )
    assert_same_rows(
        joined_df.collect(), [(*fact, get_value_as_of(*fact)) for fact in facts]
    )


def _reference_hierarchy(nodes):
    nodes_by_id = {node[:2]: node for node in nodes}
    for node in nodes:
        path = [node]
        while (parent := nodes_by_id.get((node[0], path[0][2]))) and parent not in path:
            path.insert(0, parent)
        if parent is None:
            names = [path_node[3] for path_node in path]
            yield (
                *node,
                None if None in names else ":".join(names),
                [path_node[1] for path_node in path],
            )


@pytest.mark.parametrize(
    "nodes_per_array", [1000, 50, 0], ids=["arrays", "mixed", "joins"]
)
def test_flatten_hierarchy_matches_reference_for_array_and_join_strategies(
    spark, nodes_per_array
):
    random_choice = random.Random(2).choice
    chains = [
        (length, n, n - 1, f"n{n}")
        for length in (1, 2, 3, 32, 33, 130)
        for n in range(length)
    ]
    random_graphs = [
        (
            forest,
            n,
            random_choice([None, 99, *range(30)]),
            random_choice(["a", "b:c", "", " d", "趣味"] * 3 + [None]),
        )
        for forest in range(200, 210)
        for n in range(30)
    ]
    cycles = [
        (300, 1, 1, "own parent"),
        (300, 2, 3, "x"),
        (300, 3, 2, "y"),
        (300, 4, 3, "below"),
        (300, 5, None, "root"),
    ]
    nodes = chains + random_graphs + cycles
    nodes_df = spark.createDataFrame(
        nodes, "forest long, id long, parent_id long, name string"
    )
    assert_same_rows(
        flatten_hierarchy(nodes_df, "forest", nodes_per_array).collect(),
        _reference_hierarchy(nodes),
    )


@pytest.mark.parametrize(
    "threshold", ["1000", "-1"], ids=["limited by Spark", "salted"]
)
def test_top_k_is_exact_on_skewed_data(spark, threshold):
    skewed_df = spark.range(3000).selectExpr("if(id < 2990, 0, id % 4) AS grp", "id")
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        actual = top_k(skewed_df, ["grp"], [desc("id")], 3).collect()
    rows = skewed_df.collect()
    top_ids = {
        grp: sorted((row.id for row in rows if row.grp == grp), reverse=True)[:3]
        for grp in range(4)
    }
    assert_same_rows(
        actual,
        [
            (grp, n, rank)
            for grp, ids in top_ids.items()
            for rank, n in enumerate(ids, 1)
        ],
    )


def test_remainder_row_is_added_only_for_groups_larger_than_k(spark):
    totals = [
        (1, "a", 9),
        (1, "rest", 5),
        (1, "c", 2),
        (1, "d", 1),
        (1, "e", None),
        (2, "a", 4),
    ]
    totals_df = spark.createDataFrame(totals, "grp int, label string, total long")
    actual = top_k_with_remainder(
        totals_df, ["grp"], "label", [desc_nulls_last("total")], 2, "rest"
    ).collect()
    assert_same_rows(
        actual, [(1, 1, "a", 9), (1, 2, "rest", 5), (1, 3, "rest", 3), (2, 1, "a", 4)]
    )


def test_running_totals_are_forward_filled_for_missing_months(spark):
    changes_df = spark.createDataFrame(
        [(1, 0, 5), (1, 3, 1), (1, 3, 2), (1, 9, 7), (2, 4, 1)],
        "key int, month_no int, change int",
    )
    filled_df = forward_fill_months(
        with_running_total(changes_df, ["key"], "change", "total"), "2", "5"
    ).select("key", "month_no", "total")
    assert_same_rows(
        filled_df.collect(),
        [(1, 2, 5), (1, 3, 8), (1, 4, 8), (1, 5, 8), (2, 4, 1), (2, 5, 1)],
    )
