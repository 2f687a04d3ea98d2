import json
from dataclasses import replace
from decimal import Decimal

import pytest

from reconflow.jobs.catalog_outbox import CatalogOutbox
from reconflow.jobs.catalog_sync import sync_catalog
from reconflow.jobs.daily import run_daily_jobs
from reconflow.jobs.warehouse_catalog import create_missing_products
from reconflow.plans import documents, prices
from reconflow.settings import Settings
from reconflow.sinks import dry_run, warehouse
from reconflow.sinks.stored import read_table
from tests.inputs import at, make_listing_page, make_poll, price, table, make_variant
from tests.support import SimulatedCrash, assert_rows_equal, to_multiset, stop_at

PRICES = [
    price("A1", "North", "60", product)
    for product in ("standard", "panel_basic", "panel_plus")
]
LISTED_PRODUCTS = [
    (1, "standard", "b2b"),
    (2, "panel_basic", ["b2b"]),
    (3, "panel_plus", "b2b"),
    (4, "panel_plus", "b2b"),
]
RAISED_PRICE = price("A1", "North", "75", when="07-01 09:00:00")
DUPLICATE_LISTINGS = [(1, "standard", "b2b"), (77, "standard", "b2b")]
DRAFT_SETTINGS = Settings.from_json(
    '{"product_options": {"status": "draft", "taxable": false}}'
)


@pytest.fixture
def sync(run_on):
    def run_sync(sender, price_history=PRICES, listed=LISTED_PRODUCTS, day="06-30"):
        inputs = {
            "price_history": price_history,
            "variant_history": [make_variant(1, "A1|North")],
            "store_responses": [make_listing_page(1, *listed)],
        }
        return sync_catalog(run_on(at=at(f"{day} 16:00"), **inputs), sender)

    return run_sync


def get_received_operations(storefront) -> list[tuple[str, str]]:
    return [
        (request["operation"], request["key"].split(":")[2])
        for request in storefront.received()
    ]


def test_sends_no_requests_when_catalog_is_up_to_date(sync, storefront):
    assert_rows_equal(
        sync(storefront.sender(), [price("A1", "North", "60", when="06-01 16:00:00")]),
        [],
    )
    assert storefront.received() == []


def test_failed_create_keeps_old_listing_and_is_retried_on_next_run(
    spark, tmp_path, sync, storefront
):
    invalid_prices = [
        price("A2", None, "1"),
        price("A3", "South", None),
        price("A4", "East", "1", "legacy"),
        price(None, "West", "1"),
    ]
    first_run_df = sync(
        storefront.sender(refuse=["panel_basic"]), PRICES + invalid_prices
    )
    assert_rows_equal(
        first_run_df.select("account_id", "title", "sku", "price"),
        [("A1", "A1|North", "SKU-standard", Decimal(60))],
    )
    assert get_received_operations(storefront)[2:] == [("delete", "standard")]
    catalog_dir = f"{tmp_path}/prd/catalog"
    assert_rows_equal(
        CatalogOutbox(spark, catalog_dir)
        .states()
        .select("product_short_name", "target_product_id", "state"),
        [
            ("standard", None, "done"),
            ("standard", 1, "done"),
            ("panel_basic", None, "failed"),
            ("panel_basic", 2, "withheld"),
        ],
    )
    assert_rows_equal(
        read_table(spark, f"{catalog_dir}/duplicate_listings").select("listing_ids"),
        [([3, 4],)],
    )
    assert_rows_equal(
        read_table(spark, f"{catalog_dir}/rejected_prices").select(
            "account_id", "reason"
        ),
        [
            ("A2", "no_name"),
            ("A3", "no_amount"),
            ("A4", "unknown_product"),
            (None, "no_key"),
        ],
    )

    assert_rows_equal(
        sync(storefront.sender()).select("product_short_name"), [("panel_basic",)]
    )
    assert get_received_operations(storefront)[3:] == [
        ("create", "panel_basic"),
        ("delete", "panel_basic"),
    ]
    assert spark.read.parquet(f"{tmp_path}/variant_history").count() == 2


def test_restart_does_not_resend_create_or_delete_created_product(sync, storefront):
    with stop_at("variant_history"), pytest.raises(SimulatedCrash):
        sync(storefront.sender(), PRICES[:1], listed=[])
    restarted_df = sync(
        storefront.sender(), PRICES[:1], listed=[(77, "standard", "b2b")]
    )
    assert_rows_equal(restarted_df.select("title"), [("A1|North",)])
    assert get_received_operations(storefront) == [("create", "standard")]


def test_future_dated_price_does_not_repeat_or_block_publishing(sync, storefront):
    future_prices = [price("A1", "North", "60", when="12-24 00:00:00")]
    histories = (
        future_prices,
        future_prices,
        [*future_prices, price("A2", "South", "70")],
    )
    assert [
        sync(storefront.sender(), history, listed=[]).count() for history in histories
    ] == [
        1,
        0,
        2,
    ]


def test_daily_run_does_not_republish_after_crash_between_jobs(run_on, storefront):
    run = run_on(
        price_history=PRICES[:1], form_submissions=[make_poll("1", clinic="north")]
    )
    with stop_at("form_orders"), pytest.raises(SimulatedCrash):
        run_daily_jobs(run, storefront.sender(), storefront.sender())
    requested_df = run_daily_jobs(run, storefront.sender(), storefront.sender())
    assert_rows_equal(
        requested_df, [("1", "NORTH|standard", 100, "A1", Decimal(60), True)]
    )
    assert [request["operation"] for request in storefront.received()] == [
        "create",
        "order",
    ]


def test_malformed_create_response_keeps_old_listing_and_is_reported(
    spark, tmp_path, sync, storefront
):
    for sender in (storefront.sender(cut_off=["create"]), storefront.sender()):
        assert_rows_equal(sync(sender, PRICES[:1]), [])
        unconfirmed_df = read_table(
            spark, f"{tmp_path}/prd/catalog/unconfirmed_creates"
        )
        assert_rows_equal(
            unconfirmed_df.select("product_short_name", "status_code"),
            [("standard", 201)],
        )
    assert get_received_operations(storefront) == [("create", "standard")]


def test_failed_create_is_not_retried_once_product_is_blocked_or_repriced(
    sync, storefront
):
    sync(storefront.sender(refuse=["create"]), PRICES[:1])
    updated_prices = [PRICES[0], RAISED_PRICE]
    assert_rows_equal(
        sync(storefront.sender(), updated_prices, DUPLICATE_LISTINGS, "07-01"), []
    )
    assert get_received_operations(storefront) == [("create", "standard")]

    published_df = sync(
        storefront.sender(), updated_prices, DUPLICATE_LISTINGS[1:], "07-02"
    )
    assert_rows_equal(
        published_df.select("price", "update_ts"), [(Decimal(75), at("07-02 16:00"))]
    )
    assert [request["product"].get("id") for request in storefront.received()[1:]] == [
        None,
        77,
    ]


def test_restart_after_price_change_still_publishes_new_price(sync, storefront):
    with stop_at("attempts"), pytest.raises(SimulatedCrash):
        sync(storefront.sender(), PRICES[:1])

    def publish_prices(listed, day):
        variants_df = sync(
            storefront.sender(), [*PRICES[:2], RAISED_PRICE], listed, day
        )
        return variants_df.select("product_short_name", "price", "update_ts")

    assert_rows_equal(
        publish_prices(DUPLICATE_LISTINGS, "07-01"),
        [("standard", 60, at("06-30 16:00")), ("panel_basic", 60, at("07-01 16:00"))],
    )
    assert_rows_equal(
        publish_prices(DUPLICATE_LISTINGS[1:], "07-02"),
        [("standard", 75, at("07-02 16:00"))],
    )
    assert [
        r["product"]["id"] for r in storefront.received() if r["operation"] == "delete"
    ] == [1, 77]


def test_large_product_is_stored_in_pages_and_sent_as_one_document(
    spark, tmp_path, sync, storefront
):
    accounts = [f"A{number:03}" for number in range(600)]
    account_prices = [
        price(account, 'The "Ünï"', "60") for account in reversed(accounts)
    ]
    assert (
        sync(storefront.sender(), [*account_prices, PRICES[1]], listed=[]).count()
        == 601
    )
    sent_variants = {
        r["product"]["product_type"]: r["product"]["variants"]
        for r in storefront.received()
    }
    assert [
        variant["title"] for variant in sent_variants["standard"]
    ] == accounts and len(storefront.keys()) == 2
    outbox_dir = f"{tmp_path}/prd/catalog/outbox"
    assert spark.read.parquet(f"{outbox_dir}/pages").count() == 4
    assert (
        spark.read.parquet(f"{outbox_dir}/requests")
        .filter("length(document) > 300")
        .isEmpty()
    )


def test_mock_sender_assigns_ordered_variant_ids_across_pages(spark, sync):
    account_prices = [
        price(f"A{n:03}", "North", "60", p["product_short_name"])
        for n in range(500)
        for p in PRICES
    ]
    mock_sender = dry_run.create_mock_catalog_sender(
        table(spark, "variant_history", [make_variant(1, "A1|North")])
    )
    rows = sync(mock_sender, account_prices).orderBy("product_id", "id").collect()
    assert [row.account_id for row in rows] == [f"A{n:03}" for n in range(500)] * 2
    assert len({row.id for row in rows}) == 1000


def test_product_document_reflects_draft_and_non_taxable_settings(spark):
    latest_prices_df = prices.get_latest_prices(
        table(spark, "price_history", PRICES[:1])
    )
    payload = json.loads(
        documents.build_product_documents(latest_prices_df, DRAFT_SETTINGS)
        .first()
        .document
    )["product"]
    assert (
        payload["status"],
        payload["published"],
        payload["variants"][0]["taxable"],
    ) == ("draft", False, False)


def test_create_missing_products_logs_all_fields_to_warehouse_tables(
    spark, tmp_path, run_on, storefront
):
    run = replace(
        run_on(store_responses=[make_listing_page(1, *LISTED_PRODUCTS[1:])]),
        settings=DRAFT_SETTINGS,
    )
    warehouse.write_table(
        table(spark, "price_history", PRICES), "price_list", str(tmp_path)
    )
    existing_df = table(spark, "variant_history", [make_variant(1, "A9|Old")] * 2)
    new_rows = [("A1|North", Decimal(89), False, "0")]
    for mode, expected in (
        ("append", new_rows + [("A9|Old", None, None, None)] * 2),
        ("overwrite", new_rows),
    ):
        warehouse.write_table(existing_df, f"{mode}_log", str(tmp_path))
        args = run, storefront.sender(), "price_list", f"{mode}_log", mode
        history_df = create_missing_products(*args)
        assert_rows_equal(
            history_df.select("title", "compare_at_price", "taxable", "stock_level"),
            expected,
        )
        assert to_multiset(history_df) == to_multiset(create_missing_products(*args))
        assert all(name.isupper() for name in spark.table(f"{mode}_log").columns)
    assert [request["product"]["status"] for request in storefront.received()] == [
        "draft"
    ]
