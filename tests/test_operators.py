from datetime import timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, last, row_number, when

from reconflow.operators import ranking, reshape
from reconflow.operators.assignment import match_one_to_one
from reconflow.operators.components import label_components
from reconflow.operators.timeline import (
    with_sequence_columns,
    as_of_join,
    sessionize,
    nearest_join,
)
from reconflow.operators.totals import rollup_with_subtotals
from tests import brute_force
from tests.inputs import at
from tests.support import assert_rows_equal, to_multiset, configured, get_explain_output


def generate_skewed_events(
    seed: int, count: int, step: timedelta, num_steps: int
) -> list[tuple]:
    """Generate (key, timestamp, id) rows with a hot key, null keys and many tied timestamps."""
    rng = Random(seed)
    keys = ["hot"] * 4 + ["a", "b", "c", None]
    return [
        (rng.choice(keys), at("03-10") + step * rng.randrange(num_steps), n)
        for n in range(count)
    ]


def test_with_sequence_columns_matches_window_functions(spark):
    df = spark.createDataFrame(
        generate_skewed_events(1, 300, timedelta(minutes=20), 90),
        "key string, t timestamp_ntz, id int",
    )
    df = df.withColumn("value", when(col("id") % 4 == 0, col("id")))
    window = Window.partitionBy("key").orderBy("t", "id")
    expected_df = df.select(
        "*",
        row_number().over(window),
        last("value", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        first("value", True).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    actual_df = with_sequence_columns(
        df, ["key"], ["t", "id"], "nth", {"before": "value"}, {"after": "value"}
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)


def test_as_of_join_matches_latest_row_at_or_before_timestamp(spark):
    readings = [
        ("a", at("06-01")),
        ("a", at("06-02")),
        ("a", at("06-09")),
        ("a", None),
        (None, at("06-09")),
    ]
    changes = [
        ("a", at("06-02"), 1),
        ("a", at("06-05"), None),
        ("a", at("06-10"), 3),
        (None, at("06-01"), 4),
    ]
    joined_df = as_of_join(
        spark.createDataFrame(readings, "key string, t timestamp_ntz"),
        spark.createDataFrame(changes, "key string, since timestamp_ntz, value int"),
        ["key"],
        "t",
        "since",
    )
    expected_matches = [
        (None, None),
        (at("06-02"), 1),
        (at("06-05"), None),
        (None, None),
        (None, None),
    ]
    assert_rows_equal(
        joined_df,
        [reading + change for reading, change in zip(readings, expected_matches)],
    )


def test_nearest_join_uses_calendar_days_and_breaks_ties_by_earliest(spark):
    left = [
        (key, at("06-10 23:59")) for key in ("later", "tie", "midnight", "far", None)
    ]
    right = [
        ("later", at("06-05"), 1),
        ("later", at("06-12"), 2),
        ("tie", at("06-12"), 3),
        ("tie", at("06-08"), 5),
        ("tie", at("06-08"), 4),
        ("midnight", at("06-11 00:01"), 6),
        ("far", at("06-18"), 7),
        (None, at("06-10"), 8),
    ]
    joined_df = nearest_join(
        spark.createDataFrame(left, "key string, t timestamp_ntz"),
        spark.createDataFrame(right, "key string, u timestamp_ntz, id int"),
        ["key"],
        "t",
        "u",
        tolerance_days=7,
    )
    assert_rows_equal(
        joined_df.select("key", "id", "days_apart"),
        [
            ("later", 2, 2),
            ("tie", 4, 2),
            ("midnight", 6, 1),
            ("far", None, None),
            (None, None, None),
        ],
    )


def test_sessionize_starts_new_session_only_when_gap_exceeds_limit(spark):
    times = ["10:00:00", "10:30:00", "11:00:00", "11:30:00.000001", "11:30:00.000001"]
    events = [(None, at(f"06-01 {time}"), n) for n, time in enumerate(times)]
    events = spark.createDataFrame(events, "key string, t timestamp_ntz, id int")
    sessions_df = sessionize(events, ["key"], ["t", "id"], timedelta(minutes=30))
    assert_rows_equal(
        sessions_df.select("id", col("burst_start.id").alias("first"), "burst_size"),
        [(0, 0, 3), (1, 0, 3), (2, 0, 3), (3, 3, 2), (4, 3, 2)],
    )


def test_match_one_to_one_equals_greedy_matching(spark, monkeypatch):
    monkeypatch.setattr("reconflow.operators.assignment.PAIRS_PER_RANGE", 2)
    left, right = (
        generate_skewed_events(seed, 150, timedelta(hours=12), 70) for seed in (2, 3)
    )
    ranked_pairs = sorted(
        (abs((t.date() - u.date()).days), t, a, u, b)
        for left_key, t, a in left
        for right_key, u, b in right
        if left_key is not None and left_key == right_key
    )
    expected_matches, matched_right_ids = {}, set()
    for days, _, a, _, b in ranked_pairs:
        if days <= 4 and a not in expected_matches and b not in matched_right_ids:
            expected_matches[a] = (b, days)
            matched_right_ids.add(b)
    actual_df = match_one_to_one(
        spark.createDataFrame(left, "key string, t timestamp_ntz, a int"),
        spark.createDataFrame(right, "key string, u timestamp_ntz, b int"),
        "key",
        ["t", "a"],
        ["u", "b"],
        tolerance_days=4,
    )
    assert_rows_equal(
        actual_df.select("a", "b", "days_apart"),
        [(a, *expected_matches.get(a, (None, None))) for _, _, a in left],
    )
    explode_subplan = get_explain_output(actual_df).split(
        "explode(sequence(first_step"
    )[1]
    assert "first_step" in explode_subplan.split("Exchange")[1].splitlines()[0]


@pytest.mark.parametrize("links_per_batch", [2, 10_000])
def test_label_components_handles_chains_stars_and_isolated_nodes(
    spark, links_per_batch
):
    nodes = Random(4).sample([f"n{i}" for i in range(200)], 200)
    edges = [
        *pairwise(nodes[:70]),
        *((nodes[70], leaf) for leaf in nodes[70:150]),
        *pairwise(nodes[160:150:-1]),
    ]
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_batch}
    ):
        actual_df = label_components(
            spark.createDataFrame([(node,) for node in nodes], "node string"),
            "node",
            spark.createDataFrame(
                [*edges, *edges[:9], (nodes[199], None)], "a string, b string"
            ),
            "label",
        )
    assert_rows_equal(
        actual_df,
        [
            (node, min(component))
            for node, component in brute_force.connected_components(
                nodes, edges
            ).items()
        ],
    )


@pytest.mark.parametrize("top_k_rows", [0, 1000])
def test_pagination_has_no_overlaps_or_gaps(spark, monkeypatch, top_k_rows):
    monkeypatch.setattr(ranking, "TOP_K_ROWS", top_k_rows)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        pages = [
            ranking.page(spark.range(50), "id >= 5", [desc("id")], offset, 20)
            for offset in (0, 20, 40)
        ]
        assert_rows_equal(
            reshape.union_all(*pages), list(enumerate(range(49, 4, -1), start=1))
        )


def test_page_arguments_are_optional(spark):
    assert_rows_equal(
        ranking.page(spark.range(3), "", [], 0, 0), [(1, 0), (2, 1), (3, 2)]
    )
    assert_rows_equal(ranking.page(spark.range(3), offset=2), [(3, 2)])


def test_empty_allowlist_allows_all_values(spark):
    df = spark.createDataFrame([("ACTIVE",), ("DELETED",), (None,)], "status string")
    assert df.filter(reshape.is_allowed("status", ["ACTIVE"])).count() == 1
    assert df.filter(~reshape.is_allowed("status", ["ACTIVE"])).count() == 2
    assert df.filter(reshape.is_allowed("status", [])).count() == 3


def test_rollup_distinguishes_literal_all_from_totals(spark):
    df = spark.createDataFrame([("all", "x"), ("all", "y")], "a string, b string")
    assert_rows_equal(
        rollup_with_subtotals(df, {"a": "by_a", "b": "by_b"}, n=F.count("*")),
        [
            ("by_b", "all", "x", 1),
            ("by_b", "all", "y", 1),
            ("by_a", "all", "all", 2),
            ("total", "all", "all", 2),
        ],
    )
