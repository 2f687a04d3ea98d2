"""Test that the trained models outperform rule-based baselines on held-out months."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations
from random import Random
from statistics import mean

import pytest

from reconflow.learning import account_matcher, demand, duplicate_patients, logistic
from reconflow.queries import learned
from tests.inputs import at
from tests.support import to_multiset, get_explain_output, collect_records, select

USER_LABELS_SQL = """
SELECT submission_id, c.email, min(customer_id) AS user_id,
       (SELECT min(id) FROM normalize_email WHERE match_email = c.email) AS same_email
FROM clean_submissions c JOIN request_outcomes ON request_key = 'form:' || submission_id
JOIN portal_order_sources s ON s.order_number = order_name JOIN portal_orders o ON o.id = s.order_id
GROUP BY submission_id, c.email HAVING count(DISTINCT customer_id) = 1
"""


def index_by_submission_id(rows: list[dict]) -> dict[str, dict]:
    rows_by_id = {row["submission_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def get_new_submission_ids(data_dir: str) -> set[str]:
    return set(
        index_by_submission_id(
            select(
                data_dir, "FROM clean_submissions WHERE submitted_at >= '2023-06-01'"
            )
        )
    )


def test_account_matcher_outperforms_fixed_threshold_baseline(spark, sample):
    predictions = index_by_submission_id(
        collect_records(learned.learn_account_matcher(spark, sample))
    )
    labels = select(
        sample,
        """SELECT submission_id, r.account_id AS booked, m.account_id AS matched
           FROM fuzzy_variant_match m
           JOIN request_outcomes r ON request_key = 'form:' || submission_id
           WHERE r.account_id IS NOT NULL""",
    )
    held_out = [
        (*row[1:], predictions[row[0]]["predicted_account_id"])
        for row in to_multiset(labels)
        if row[0] in predictions
    ]
    assert set(predictions) == get_new_submission_ids(sample) and len(held_out) >= 400
    error_count = sum(label != predicted for label, _, predicted in held_out)
    assert error_count <= 0.5 * sum(
        label != baseline for label, baseline, _ in held_out
    )
    for row in predictions.values():
        assert (row["predicted_account_id"] is None) == (row["confidence"] is None)
        assert row["confidence"] is None or (
            row["account_name"] and 0 <= row["confidence"] <= 1
        )


def test_saved_account_model_matches_aliases_and_accounts_without_orders(
    spark, tmp_path
):
    input_schema = "account_name string, product_short_name string"
    account_id_by_name = {
        "DR OKAFOR": "A1",
        "NORTHGATE IMAGING": "A1",
        "SOUTHMERE IMAGING": "A2",
    }
    training_rows = [
        (name, "standard", account_id, at(f"0{month}-01"))
        for name, account_id in account_id_by_name.items()
        for month in range(1, 6)
    ]
    account_matcher.train(
        spark.createDataFrame(
            training_rows,
            f"{input_schema}, booked_id string, submitted_at timestamp_ntz",
        ),
        spark.createDataFrame(
            [("WESTHOLT IMAGING", "standard", "A3")],
            f"{input_schema}, account_id string",
        ),
        str(tmp_path),
    )
    expected = {
        "OKAFOR, DR": "A1",
        "IMAGING SOUTHMERE": "A2",
        "WESTHOLT": "A3",
        "ZZZ": None,
        "?": None,
        None: None,
    }
    predictions_df = account_matcher.predict(
        spark.createDataFrame([(name, "standard") for name in expected], input_schema),
        str(tmp_path),
    )
    assert (
        dict(predictions_df.select("account_name", "predicted_account_id").collect())
        == expected
    )


def test_patient_linkage_outperforms_email_match_baseline(spark, sample):
    predictions = index_by_submission_id(
        collect_records(learned.learn_patient_linkage(spark, sample))
    )
    held_out = [
        row | predictions[row["submission_id"]]
        for row in select(sample, USER_LABELS_SQL)
        if row["submission_id"] in predictions
    ]
    assert set(predictions) == get_new_submission_ids(sample) and len(held_out) >= 400
    error_count = sum(row["predicted_user_id"] != row["user_id"] for row in held_out)
    assert error_count <= 0.25 * sum(
        row["same_email"] != row["user_id"] for row in held_out
    )


def test_failure_model_outperforms_base_rate(spark, sample):
    predictions = index_by_submission_id(
        collect_records(learned.predict_order_failure(spark, sample))
    )
    labels = select(
        sample,
        """SELECT submission_id,
                  (NOT first(created ORDER BY received_at, response_id))::INT AS label
           FROM clean_submissions
           JOIN parse_order_responses ON request_key = 'form:' || submission_id
           GROUP BY submission_id""",
    )
    labels = dict(list(to_multiset(labels)))
    assert set(predictions) == get_new_submission_ids(sample)
    assert all(
        row["label"] == labels.get(key) and 0 <= row["failure_probability"] <= 1
        for key, row in predictions.items()
    )
    base_rate = mean(label for key, label in labels.items() if key not in predictions)
    held_out = [row for row in predictions.values() if row["label"] is not None]
    brier_score = mean(
        (row["label"] - row["failure_probability"]) ** 2 for row in held_out
    )
    assert brier_score <= 0.85 * mean(
        (row["label"] - base_rate) ** 2 for row in held_out
    )


@pytest.mark.parametrize("labels", [[], [1] * 500, [0, 1] * 500])
def test_logistic_weights_are_finite_for_empty_single_class_and_separable_data(
    spark, labels
):
    training_df = spark.createDataFrame(
        [(label, label, 0) for label in labels], "label int, same int, constant int"
    )
    probability = logistic.probability(
        logistic.fit(training_df, ["same", "constant"], "label")
    )
    assert (
        0.5
        <= spark.createDataFrame([(1, 0)], "same int, constant int")
        .select(probability)
        .first()[0]
        < 1
    )


def test_forecast_outperforms_naive_last_week_baseline(spark, sample):
    order_weeks_sql = "SELECT account_id, sku, date_trunc('week', confirmed_at)::DATE FROM request_outcomes"
    order_counts = to_multiset(
        select(
            sample,
            f"{order_weeks_sql} WHERE account_id IS NOT NULL AND sku IS NOT NULL",
        )
    )
    series_keys = {row[:2] for row in order_counts if row[2] < date(2023, 5, 29)}
    forecasts = to_multiset(learned.forecast_kit_demand(spark, sample))
    assert Counter(row[:2] for row in forecasts) == dict.fromkeys(series_keys, 4)
    assert all(row[3] == order_counts[row[:3]] and row[4] >= 0 for row in forecasts)
    baseline_error = sum(
        abs(row[3] - order_counts[(*row[:2], date(2023, 5, 22))]) for row in forecasts
    )
    assert sum(abs(row[3] - row[4]) for row in forecasts) <= 0.9 * baseline_error


def test_forecast_extrapolates_trend_and_ignores_orders_after_cutoff(spark):
    training_orders = [
        ("A1", "SKU", at("03-06") + timedelta(weeks=week))
        for week in range(12)
        for _ in range(week + 1)
    ]
    excluded_orders = [("A1", "SKU", at("05-29"))] * 99 + [
        ("A2", "SKU", at("05-30")),
        (None, "SKU", at("05-01")),
    ]
    outcomes_df = spark.createDataFrame(
        training_orders + excluded_orders,
        "account_id string, sku string, confirmed_at timestamp_ntz",
    )
    forecast_df = demand.forecast(outcomes_df, date(2023, 5, 29), weeks=2).orderBy(
        "week_start"
    )
    assert forecast_df.select("actual", "forecast").collect() == [(99, 13.0), (0, 14.0)]


def test_agreement_pattern_counts_match_brute_force(spark):
    rng = Random(5)
    patients = [
        [
            rng.choice(["a", "b", "c", None])
            for _ in duplicate_patients.COMPARISON_FIELDS
        ]
        for _ in range(60)
    ]

    def to_bitmask(flags) -> int:
        return sum(bool(flag) << bit for bit, flag in enumerate(flags))

    expected = Counter(
        (to_bitmask(a) & to_bitmask(b), to_bitmask(x and x == y for x, y in zip(a, b)))
        for a, b in combinations(patients, 2)
    )
    profiles = [
        (str(n), (to_bitmask(fields), fields)) for n, fields in enumerate(patients)
    ]
    profiles = spark.createDataFrame(
        profiles, "node string, profile struct<shape int, fields array<string>>"
    )
    assert duplicate_patients.count_agreement_patterns(profiles) == expected


def test_patient_clusters_agree_with_held_out_order_labels(spark, sample):
    assignments = to_multiset(learned.cluster_duplicate_patients(spark, sample))
    cluster_by_record = {
        (source, record_id): cluster_id
        for source, record_id, cluster_id, _ in assignments
    }
    cluster_sizes = Counter(cluster_by_record.values())
    assert len(cluster_by_record) == assignments.total() and all(
        size == cluster_sizes[cluster_id] for _, _, cluster_id, size in assignments
    )

    # Exclude front desk emails: those orders belong to the desk's portal user, not the patient.
    labels = [
        row
        for row in select(sample, USER_LABELS_SQL)
        if not row["email"].startswith("desk")
    ]
    assert (
        mean(
            cluster_by_record["form", row["submission_id"]]
            == cluster_by_record["portal", str(row["user_id"])]
            for row in labels
        )
        >= 0.93
    )
    birth_dates = defaultdict(set)
    for row in select(sample, "FROM clean_submissions WHERE dob != ''"):
        birth_dates[cluster_by_record["form", row["submission_id"]]].add(row["dob"])
    assert mean(len(dates) == 1 for dates in birth_dates.values()) >= 0.99


def test_build_match_edges_uses_single_shuffle(spark):
    patients = [
        ("1", (15, list("abcd"))),
        ("2", (7, [*"abc", None])),
        ("3", (15, list("wxyz"))),
    ]
    profiles_df = spark.createDataFrame(
        patients, "node string, profile struct<shape int, fields array<string>>"
    )
    model = duplicate_patients.fit(Counter({(15, 15): 100, (15, 0): 10_000}))
    edges_df = duplicate_patients._build_match_edges(profiles_df, model, 0.8)
    assert get_explain_output(edges_df).count("Exchange") == 1
    assert {edge for edge in to_multiset(edges_df) if edge[0] != edge[1]} == {
        ("1", "2"),
        ("2", "1"),
    }
