"""Check queries with no SQL equivalent against plain Python implementations on the same data."""

import json
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import combinations, product

from reconflow.functions.weighted import weighted_score
from reconflow.queries import (
    catalog_steps,
    forms,
    orders,
    products,
    reconciliation,
    sql,
)
from tests import brute_force
from tests.brute_force import edit_score, normalize_text
from tests.inputs import RUN_AT, at
from tests.support import (
    assert_rows_equal,
    to_multiset,
    collect_records,
    run_duckdb_query,
    sample_dir,
    select,
)


def test_one_to_one_order_match(spark, data_dir):
    pairs = select(
        data_dir,
        """SELECT * FROM evidence_pairs WHERE submitted_at > TIMESTAMP '2023-05-31 16:30:00'
           ORDER BY days_apart, submitted_at, submission_id, ordered_at, order_id""",
    )
    matches, matched_orders = {}, set()
    for pair in pairs:
        submission_key = (pair["submission_id"], pair["email"])
        order_key = (
            pair["email"],
            pair["order_id"],
        )
        both_unmatched = (
            matches.setdefault(submission_key, (None, None))[0] is None
            and order_key not in matched_orders
        )
        if both_unmatched and pair["order_id"] is not None and pair["days_apart"] <= 7:
            matches[submission_key] = (pair["order_id"], pair["days_apart"])
            matched_orders.add(order_key)
    assert matched_orders
    assert_rows_equal(
        reconciliation.one_to_one_order_match(spark, data_dir),
        [k + v for k, v in matches.items()],
    )


def test_form_sync_backfill_equals_seven_separate_runs(spark, data_dir):
    pending_dates = defaultdict(list)
    for run_at in (RUN_AT - timedelta(days) for days in range(7)):
        statement = (
            sql.build_statement("pending_submissions")
            .replace("2023-05-31 16:30:00", str(run_at - timedelta(30)))
            .replace(
                "TIMESTAMP '2023-05-01'",
                f"'{run_at.date() - timedelta(60)}' AND ordered_at <= '{run_at}'",
            )
            .replace(
                "FROM form_submissions",
                f"FROM form_submissions WHERE fetched_at <= '{run_at}'",
            )
        )
        for submission_id in run_duckdb_query(data_dir, statement)[
            "submission_id"
        ].to_pylist():
            pending_dates[submission_id].append(run_at.date())
    expected = [
        (submission_id, min(days), max(days), len(days))
        for submission_id, days in pending_dates.items()
    ]
    assert_rows_equal(reconciliation.form_sync_backfill(spark, data_dir), expected)


def test_patient_identity_clusters(spark, data_dir):
    email_kit_pairs = """SELECT email, kit_code FROM clean_submissions
                 UNION SELECT email, kit_code FROM portal_order_details"""
    email_kit_pairs = [
        row for row in to_multiset(select(data_dir, email_kit_pairs)) if row[0]
    ]
    known_kits = {
        row["code"]
        for row in select(data_dir, "SELECT (code).$key AS code FROM portal_kits")
    }
    edges = [
        (a, b)
        for (a, kit), (b, other_kit) in combinations(email_kit_pairs, 2)
        if kit and kit == other_kit and kit in known_kits
    ]
    components = brute_force.connected_components(
        {email for email, _ in email_kit_pairs}, edges
    )
    expected = [
        (email, min(component), len(component))
        for email, component in components.items()
    ]
    assert edges
    assert_rows_equal(
        reconciliation.patient_identity_clusters(spark, data_dir), expected
    )


def test_approx_patient_counts_are_within_tolerance(spark, data_dir):
    patients = defaultdict(list)
    for row in select(
        data_dir, "FROM clean_submissions WHERE account_name IS NOT NULL"
    ):
        account = row["account_name"]
        month = f"{row['submitted_at']:%Y-%m}"
        for group in (
            ("month", account, month),
            ("account", account, "all"),
            ("total", "all", "all"),
        ):
            patients[group].append((row["first_name"], row["last_name"], row["dob"]))
    actual = {
        row[:3]: row[3:]
        for row in to_multiset(forms.approx_patients_per_account(spark, data_dir))
    }
    assert actual.keys() == patients.keys()
    for group, (submission_count, estimate) in actual.items():
        exact_count = len(set(patients[group]))
        assert submission_count == len(patients[group])
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_lag_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    groups = select(
        data_dir,
        """SELECT product_short_name, strftime(submitted_at, '%Y-%m') AS month,
                  list_sort(list(date_diff('second', submitted_at, confirmed_at))) AS lags
           FROM clean_submissions JOIN request_outcomes ON request_key = 'form:' || submission_id
           WHERE confirmed_at IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in to_multiset(forms.approx_order_lag_quantiles(spark, data_dir))
    }
    assert len(actual) == len(groups) > 0
    for product_name, month, lags in to_multiset(groups):
        count, *estimates = actual[product_name, month]
        assert count == len(lags) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(lags, estimate) + 1, bisect_right(lags, estimate) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.001 * count + 1 for rank in ranks
            )


def test_product_documents_round_trip_to_source_variants(spark, data_dir):
    variants = defaultdict(list)
    for row in select(data_dir, "FROM variant_records"):
        variants[row.pop("product_short_name")].append(row)
    collected_variants = defaultdict(list)
    for page in collect_records(
        catalog_steps.collect_variants(spark, data_dir).orderBy("page")
    ):
        collected_variants[page["product_short_name"]] += page["variants"]
    actual = to_multiset(products.product_documents(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(variants)
    for name, count, total_price, document in actual:
        expected = sorted(variants[name], key=lambda variant: variant["title"])
        assert (count, total_price) == (
            len(expected),
            sum(variant["price"] for variant in expected),
        )
        assert collected_variants[name] == expected
        payload = json.loads(document, parse_float=Decimal)["product"]
        assert payload.pop("title") and payload.pop("vendor")
        assert payload == {
            "body_html": "",
            "status": "active",
            "product_type": name,
            "published": False,
            "tags": ["b2b", name, "imaging_centers"],
            "variants": expected,
        }


def test_order_documents_round_trip_to_source_requests(spark, awkward_tables):
    expected = select(
        awkward_tables,
        """SELECT 'form:' || submission_id, variant_id, product_id, n.first_name, n.last_name,
                  email, account_name
           FROM pending_submissions JOIN fuzzy_variant_match USING (submission_id)
           JOIN standardize_name n USING (submission_id) WHERE variant_id IS NOT NULL
           UNION ALL
           SELECT request_key, variant_id, product_id, first_name, last_name, email,
                  'Marketplace Direct'
           FROM registered_buyers CROSS JOIN marketplace_variant""",
    )
    actual = collect_records(orders.order_documents(spark, awkward_tables))
    for row in actual:
        order = json.loads(row.pop("document"))["order"]
        name_fields = {"first_name": row["first_name"], "last_name": row["last_name"]}
        address = order.pop("billing_address")
        assert (
            address.items() >= {**name_fields, "company": row["company"]}.items()
            and len(address) == 9
        )
        assert order == {
            "line_items": [
                {
                    "variant_id": row["variant_id"],
                    "product_id": row["product_id"],
                    "quantity": 1,
                }
            ],
            "customer": {**name_fields, "email": row["email"]},
            "email": row["email"],
            "phone": address["phone"],
            "tags": "Sync: Failed",
            "shipping_address": address,
            "financial_status": "paid",
            "send_receipt": False,
            "send_fulfillment_receipt": False,
            "test": False,
        }
    assert to_multiset(actual) == to_multiset(expected)


REPUBLISHED_SQL = """
SELECT product_short_name, account_id, account_id || '|' || account_name AS title,
       'SKU-' || product_short_name AS sku, price, TIMESTAMP '2023-06-30 16:00:00' AS update_ts, env
FROM publishable_prices JOIN plan_catalog_changes USING (product_short_name)
JOIN detect_stale_catalog USING (env)
WHERE env = 'prd' AND scope = 'all' AND stale AND action IN ('create', 'replace')
"""


def test_catalog_price_sync_appends_new_variants_in_account_order(spark, data_dir):
    actual = sorted(
        collect_records(products.catalog_price_sync(spark, data_dir)),
        key=lambda row: row["id"],
    )
    previous_max = select(
        data_dir,
        "SELECT max(id) AS id, max(product_id) AS product_id FROM variant_history",
    )[0]
    ids = [row.pop("id") for row in actual]
    listings = {(row["product_short_name"], row.pop("product_id")) for row in actual}
    assert to_multiset(actual) == to_multiset(select(data_dir, REPUBLISHED_SQL))
    assert len(set(ids)) == len(ids) and min(ids) > previous_max["id"]
    assert len(listings) == len(dict(listings)) == len(set(dict(listings).values()))
    for name, product_id in listings:
        account_ids = [
            row["account_id"] for row in actual if row["product_short_name"] == name
        ]
        assert (
            account_ids == sorted(account_ids)
            and product_id > previous_max["product_id"]
        )


def test_daily_sync_orders_use_newly_published_variants(spark):
    data_dir = sample_dir("sf0.001")
    new_variants = sorted(
        select(data_dir, REPUBLISHED_SQL), key=lambda row: row["account_id"]
    )
    catalog = {
        row["matched_key"]: (row["account_id"], row["price"], False)
        for row in select(data_dir, "FROM catalog_keys")
    }
    for row in new_variants:
        account, name = (part.strip() for part in row["title"].split("|")[:2])
        catalog[f"{name.upper()}|{row['product_short_name']}"] = (
            account,
            row["price"],
            True,
        )
    expected = []
    for row in select(
        data_dir, "FROM pending_submissions JOIN composite_key USING (submission_id)"
    ):
        neg_score, key = min(
            (-edit_score(normalize_text(row["typed_key"]), normalize_text(key)), key)
            for key in catalog
        )
        if -neg_score >= 90:
            expected.append((row["submission_id"], key, -neg_score, *catalog[key]))
    assert new_variants[0]["update_ts"] == at("06-30 16:00")
    assert_rows_equal(orders.daily_sync_run(spark, data_dir), expected)
