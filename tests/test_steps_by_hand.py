"""Test the step queries on a small dataset against hand-computed expected results."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from reconflow.plans import documents, portal, prices
from reconflow.queries import catalog_steps, form_steps, marketplace_steps
from reconflow.sources.tables import InputTables
from tests.inputs import (
    RUN_AT,
    answers,
    at,
    make_listing_page,
    make_order_body,
    make_poll,
    make_portal_tables,
    price,
    make_registration,
    response,
    table,
    make_variant,
    write_tables,
)
from tests.support import assert_rows_equal

A, B = "a@mail.example", "b@mail.example"
TIERED_ANSWERS = answers(
    patientsName={"first": " éva ", "last": "VAN DYK"},
    patientsEmail=" B@Mail.example",
    patientsDob={"datetime": "1990-01-02"},
    imagingCenters="imaging north",
    kitCode43="k2",
    panelTest="The PLUS one",
)
TABLES = {
    "form_submissions": [
        make_poll("a", kit=" k1"),
        make_poll("b", form_id="700200", answers=TIERED_ANSWERS),
        make_poll("gone", created_at="2023-01-01 00:00:00"),
        make_poll("gone", status="DELETED", fetched_at=at("06-22")),
        make_poll("trial", clinic=" test "),
    ],
    **make_portal_tables(
        {"email": "A@mail.example ", "kit": "K1", "name": "#1"},
        {"email": A, "name": "#2", "ordered_at": at("06-19")},
        {"email": B, "name": "#3", "ordered_at": at("01-01").replace(year=2020)},
        {"kit": "K2", "ordered_at": None},
    ),
    "kit_inventory": [
        {"sheet_row": n, "kit_code": "k1 ", "device_id": f"0{n}"} for n in (2, 3)
    ],
    "price_history": [
        price("A1", "North Imaging", "60"),
        price("A2", "Old", "5", "legacy", when="13-01 00:00:00"),
    ],
    "variant_history": [
        make_variant(1, " A1 | North Imaging"),
        make_variant(2, "A2|Marketplace Direct"),
    ],
    "market_registrations": [
        make_registration(2, " 07"),
        make_registration(3, "4"),
        make_registration(4, "9", "registered"),
    ],
    "store_responses": [
        response(1, "market:7", "06-23"),
        response(
            2,
            "form:b",
            "06-23",
            body=make_order_body(2, line_items=[{"variant_title": "A1|North Imaging"}]),
        ),
        response(3, "form:b", "06-25"),
        make_listing_page(
            4,
            (5, "standard", "x, b2b"),
            (6, "standard", ["b2b"]),
            (7, "panel_plus", "non-b2b"),
        ),
        response(
            5,
            None,
            "06-01",
            kind="create_product",
            body=json.dumps({"product": {"variants": [{"id": 8, "price": "1.5"}]}}),
        ),
    ],
}
# Maps each query to (space-separated columns to select, expected rows).
CASES = {
    form_steps.filter_status: ("id", [("a",), ("b",), ("trial",)]),
    form_steps.first_non_null: ("kit_code", [(" k1",), ("k2",), (None,), (None,)]),
    form_steps.extract_name: ("first", [("mary ann",)] * 3 + [(" éva ",)]),
    form_steps.extract_date_answer: ("dob", [(None,)] * 3 + [("1990-01-02",)]),
    form_steps.classify_product: (
        "product_short_name",
        [("standard",)] * 3 + [("panel_plus",)],
    ),
    form_steps.union_forms: (
        "form_id tier",
        [("700100", None)] * 3 + [("700200", "The PLUS one")],
    ),
    form_steps.normalize_email: ("match_email", [(A,), (A,), (B,), (None,)]),
    form_steps.drop_test_submissions: (
        "first_name kit_code",
        [("MARY ANN", "K1"), ("ÉVA", "K2")],
    ),
    form_steps.filter_lookback: ("id", [("a",), ("b",), ("1",), ("2",)]),
    form_steps.join_order_details: (
        "order_id kit_code",
        [(1, "K1"), (2, None), (3, None), (4, "K2")],
    ),
    form_steps.match_by_kit: ("email order_id", [(A, 1)]),
    form_steps.match_by_email: ("email order_id", [(A, 1), (A, 2)]),
    form_steps.merge_match_evidence: ("*", [(A, 0, 1, 1)]),
    form_steps.anti_join_pending: ("submission_id", [("b",)]),
    form_steps.attach_match: ("*", [("a", "LP2"), ("b", None)]),
    form_steps.rank_closest_match: ("order_name days_apart", [("#2", 3)]),
    form_steps.fuzzy_join: (
        "typed_key variant_id score",
        [("NORTH IMAGING|standard", 1, 100)],
    ),
    form_steps.score_pairs: ("booked_name sorted_score", [("NORTH IMAGING", 100)]),
    form_steps.standardize_name: (
        "first_name last_name",
        [("Mary ann", "O'neil"), ("Éva", "Van dyk")],
    ),
    form_steps.enrich_inventory: (
        "submission_id sample_number",
        [("a", "02"), ("a", "03"), ("b", None)],
    ),
    catalog_steps.parse_timestamp: ("read_as", [(at("06-25 09:00"),), (None,)]),
    catalog_steps.validate_product_domain: ("account_id", [("A2",)]),
    catalog_steps.filter_tagged_products: ("product_id", [(5,), (6,)]),
    catalog_steps.find_duplicate_products: ("*", [("prd", "standard", 2)]),
    catalog_steps.variant_records: (
        "option1 compare_at_price price",
        [("A1|North Imaging", 89, 60)],
    ),
    catalog_steps.sink_catalog_outbox: (
        "env operation",
        [("dev", "create"), ("beta", "create")],
    ),
    catalog_steps.flatten_variants: ("id price", [(8, 1.5)]),
    catalog_steps.split_variant_title: (
        "account_id account_name",
        [("A1", "NORTH IMAGING"), ("A2", "MARKETPLACE DIRECT")],
    ),
    marketplace_steps.take_batch: ("user_number", [(7,), (9,)]),
    marketplace_steps.filter_equals: ("sheet_row", [(2,), (3,)]),
    marketplace_steps.fill_report_nulls: (
        "user_number order_id",
        [("7", "1"), ("4", "")],
    ),
    marketplace_steps.run_summary: (
        "rows_read attempted created failed",
        [(3, 2, 1, 1)],
    ),
    marketplace_steps.lookup_orders: ("order_name", [("#1",)]),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the queries concurrently, since a single small query leaves most cores idle."""
    data_dir = write_tables(tmp_path_factory.mktemp("by_hand"), **TABLES)

    def run_query(query):
        return query(spark, data_dir).select(CASES[query][0].split()).toArrow()

    with ThreadPoolExecutor(5) as pool:
        yield {query: pool.submit(run_query, query) for query in CASES}


@pytest.mark.parametrize("query", CASES)
def test_step_query_returns_expected_rows(results, query):
    assert_rows_equal(results[query].result(), CASES[query][1])


def test_variants_are_paginated_per_product(spark):
    account_products = [
        ("c", "standard"),
        ("a", "standard"),
        ("z", "panel_plus"),
        ("b", "standard"),
    ]
    history = table(
        spark,
        "price_history",
        [price(id_, "North", "1", p) for id_, p in account_products],
    )
    pages = documents.paginate_variants(
        documents.build_variant_records(prices.get_latest_prices(history)), page_size=2
    )
    assert_rows_equal(
        pages.select("product_short_name", "page", "variant_count", "variants.title"),
        [
            ("standard", 1, 2, ["a", "b"]),
            ("standard", 2, 1, ["c"]),
            ("panel_plus", 1, 1, ["z"]),
        ],
    )


def test_latest_order_details_limit_applies_to_rows_not_orders(spark, tmp_path):
    portal_tables = make_portal_tables(
        {"name": "#b"}, {"name": "#n", "ordered_at": at("06-23")}, {"name": "#0"}
    )
    portal_tables["portal_order_sources"].append({"order_id": 1, "order_number": "#a"})
    details = portal.get_order_details(
        InputTables(spark, write_tables(tmp_path, **portal_tables)).portal, RUN_AT
    )
    latest_details = portal.get_latest_order_details(details, limit=2)
    assert_rows_equal(
        latest_details.select("position", "order_id", "store_order_name"),
        [(1, 2, "#n"), (2, 1, "#a")],
    )
