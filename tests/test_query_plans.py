"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import col, lit, when

from reconflow.operators.sieve import bloom_prefilter
from reconflow.operators.skew import skew_join
from reconflow.plans import submissions
from reconflow.queries import forms, orders, products, reconciliation
from reconflow.session import materialize, get_shared_dir
from reconflow.sinks import dry_run
from reconflow.sources.tables import InputTables
from tests.support import configured, get_explain_output


@pytest.mark.parametrize(
    "query, pushed, unread",
    [
        (products.latest_variants, "EqualTo(env,prd)", None),
        (orders.request_outcomes, "EqualTo(kind,create_order)", None),
        (
            reconciliation.portal_order_details,
            "GreaterThanOrEqual(ordered_at,2023-05-01",
            None,
        ),
        (forms.flatten_submissions, "", "ip:string"),
        (products.detect_stale_catalog, "", "title:string"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample, query, pushed, unread
):
    plan = get_explain_output(query(spark, sample), "formatted")
    assert any(
        pushed in line for line in re.findall("PushedFilters.*|ReadSchema.*", plan)
    )
    assert unread is None or unread not in "".join(re.findall("ReadSchema.*", plan))
    assert "Python" not in plan


def test_answers_are_parsed_once_and_pruned_before_single_shuffle(spark, sample):
    clean_df = submissions.clean(InputTables(spark, sample).read("form_submissions"))
    plan = get_explain_output(clean_df, "formatted")
    (shuffle_input,) = re.findall(r"\) Exchange\nInput.*", plan)
    assert "answers" not in shuffle_input
    assert re.search("row_number.*Partial", plan)
    # Expect the typed parse plus a lenient fallback that runs only when the typed parse fails.
    assert len(re.findall(r'"items":\[, answers', plan)) == 2


def test_pagination_uses_top_k_instead_of_full_sort(spark, sample):
    assert "TakeOrderedAndProject" in get_explain_output(
        forms.page_submissions(spark, sample)
    )


def test_materialize_checkpoints_to_shared_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", "")
    assert checkpoint_dir in get_shared_dir(spark)
    assert b"ReliableCheckpointRDD" in materialize(spark.range(3)).rdd.toDebugString()


def test_skew_join_splits_hot_key_when_joining_an_aggregate(spark):
    skewed_df = spark.range(60_000).select(
        when(col("id") % 3 > 0, col("id") % 50).otherwise(0).alias("key"), "id"
    )
    counts_df = spark.range(100).groupBy((col("id") % 50).alias("key")).count()
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(spark, skew_conf):
        baseline_df = skewed_df.join(counts_df, "key", "left")
        skew_join_df = skew_join(skewed_df, counts_df, "key", "left")
        assert sorted(skew_join_df.collect()) == sorted(baseline_df.collect())
    assert "skew=true" in get_explain_output(
        skew_join_df
    ) and "skew=true" not in get_explain_output(baseline_df)


def test_skew_join_matches_int_and_long_keys(spark):
    int_df = spark.range(5).select(col("id").cast("int"))
    assert skew_join(spark.range(5), int_df, "id").count() == 5


def test_questions_are_deduplicated_without_grouping_by_submission_id(spark):
    answers = '{"1":{"name":"a"},"1":{"name":"a","answer":{}},"2":{"name":"a"},"1":{"name":"a"}}'
    polls = spark.createDataFrame(
        [("7", "f", None, answers, 1)] * 2,
        "id string, form_id string, created_at string, answers string, fetched_at int",
    )
    profile = submissions.profile_questions(polls).drop("first_seen", "last_seen")
    assert "keys=[id" not in get_explain_output(profile)
    assert sorted(profile.collect()) == [
        ("f", "1", "a", 1, 1, 1),
        ("f", "2", "a", 1, 0, 0),
    ]


def test_responses_are_bloom_filtered_to_due_requests_before_shuffle(spark, sample):
    responses = InputTables(spark, sample).responses
    due_requests = materialize(
        responses.select("request_key").dropna().distinct().limit(50)
    )
    match_count = responses.join(due_requests, "request_key").count()
    assert (
        match_count
        <= bloom_prefilter(responses, due_requests, "request_key").count()
        <= match_count + 5
    )
    replayed_df = dry_run.create_attempt_replay_sender(responses, "prd")(
        due_requests.withColumn("attempt", lit(1))
    )
    assert "bit_or" in get_explain_output(replayed_df)
