"""Test each stream with incremental input, a simulated mid-batch failure and a restart."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reconflow.plans import catalog, reconcile
from reconflow.plans.marketplace import ChannelVariant
from reconflow.sources.tables import InputTables, read_table_stream
from reconflow.streaming import (
    marketplace_orders,
    monitoring,
    pending_orders,
    price_changes,
)
from tests.inputs import (
    RUN_AT,
    make_arrow_table,
    at,
    make_poll,
    make_portal_tables,
    price,
    make_registration,
    response,
    table,
    make_variant,
    write_tables,
)
from tests.support import assert_rows_equal, stop_at


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that writes rows to a table's source directory and opens a new stream on it."""

    def write_and_read_stream(table_name: str, *rows: dict):
        source_dir = tmp_path / table_name
        source_dir.mkdir(exist_ok=True)
        if rows:
            pq.write_table(
                make_arrow_table(table_name, list(rows)),
                source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
            )
        return read_table_stream(spark, table_name, str(source_dir))

    return write_and_read_stream


def test_pending_queue_applies_updates_deletes_and_late_kit_claims(
    spark, tmp_path, arrive
):
    portal = InputTables(
        spark, write_tables(tmp_path / "in", **make_portal_tables({"kit": "K1"}))
    ).portal
    orders = reconcile.index_orders(portal, RUN_AT)

    def process_submissions(*polls):
        pending_queue = pending_orders.PendingQueue(
            spark, str(tmp_path), orders, RUN_AT
        )
        pending_queue.follow(arrive("form_submissions", *polls))
        return sorted(row.email for row in pending_queue.read().collect())

    kit_claim = make_poll("old", "a", "K1", created_at="2023-01-05 09:00:00")
    assert process_submissions(
        make_poll("1", "a"),
        make_poll("1", "a"),
        make_poll("2", "b"),
        make_poll("3", "c"),
        make_poll("4", ""),
    ) == [
        "a",
        "b",
        "c",
    ]
    with stop_at("queue"), pytest.raises(StreamingQueryException):
        process_submissions(
            kit_claim,
            make_poll("2", "edited", fetched_at=at("06-22")),
            make_poll("3", "older", fetched_at=at("06-20")),
        )
    assert process_submissions() == ["c", "edited"]
    deletion_fields = {"status": "DELETED", "fetched_at": at("06-23")}
    assert process_submissions(
        kit_claim | deletion_fields, make_poll("3", "c", **deletion_fields)
    ) == ["a", "edited"]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/rejected").drop("commit"), [("4", "no_email")]
    )

    next_month_queue = pending_orders.PendingQueue(
        spark, str(tmp_path), orders, at("07-30 16:30")
    )
    next_month_queue.refresh()
    assert_rows_equal(next_month_queue.read(), [])


def test_late_arriving_price_updates_only_previous_price(spark, tmp_path, arrive):
    def process_prices(*rows):
        price_changes.process_price_stream(
            arrive("price_history", *rows), str(tmp_path)
        )

    def read_unpublished_prices(*variants):
        history_df = table(spark, "variant_history", list(variants))
        listings_df = catalog.listings(table(spark, "store_responses", []))
        return price_changes.get_unpublished_prices(
            str(tmp_path), history_df, listings_df, "prd"
        ).select("price", "previous_price", "action")

    process_prices(
        price("A1", "North", "3"),
        price("A1", "North", "1", when="05-01 00:00:00"),
        price("A1", "North", "9", "legacy"),
    )
    with stop_at("current"), pytest.raises(StreamingQueryException):
        process_prices(
            price("A1", "North", "2", when="06-01 16:00:00"), price(None, "North", "9")
        )
    process_prices()
    assert_rows_equal(
        read_unpublished_prices(make_variant(1, "A1|North")),
        [(Decimal(3), Decimal(2), "create")],
    )
    assert_rows_equal(read_unpublished_prices(), [(Decimal(3), None, "create")])
    assert_rows_equal(
        read_unpublished_prices(make_variant(1, "A1|North", when="06-25 09:00:00")), []
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/rejected").select("reason"),
        [("no_key",), ("unknown_product",)],
    )


def test_buyers_are_queued_exactly_once_after_variant_is_available(run_on, arrive):
    def process_registrations(*rows, variant=ChannelVariant(5, 900)):
        registration_stream = arrive("market_registrations", *rows)
        outbox = marketplace_orders.process_registration_stream(
            registration_stream, variant, run_on()
        )
        return outbox.requests().select("request_key", "sheet_row")

    assert_rows_equal(
        process_registrations(
            make_registration(2, "8"),
            make_registration(3, "9", "PENDING"),
            variant=ChannelVariant(),
        ),
        [],
    )
    assert_rows_equal(process_registrations(), [("market:8", 2)])
    with stop_at("outbox"), pytest.raises(StreamingQueryException):
        process_registrations(
            make_registration(4, "08"),
            make_registration(5, "9"),
            make_registration(6, "1"),
            make_registration(7, "x"),
        )
    assert_rows_equal(
        process_registrations(), [("market:8", 2), ("market:9", 5), ("market:1", 6)]
    )


def test_hourly_counts_include_late_and_duplicate_rows(tmp_path, arrive):
    def run_volume_monitor(*polls):
        return monitoring.monitor_volume(
            arrive("form_submissions", *polls), str(tmp_path)
        ).drop("form_id")

    late_fields = {"fetched_at": at("06-22 10:00:01")}
    assert_rows_equal(
        run_volume_monitor(
            make_poll("1", fetched_at=at("06-22 10:00")), make_poll("2", **late_fields)
        ),
        [(at("06-20 10:00"), 2, 2, 1)],
    )
    with stop_at("counts"), pytest.raises(StreamingQueryException):
        run_volume_monitor(
            make_poll("1", **late_fields),
            make_poll("2"),
            make_poll("3", **late_fields),
            make_poll("3", **late_fields),
            make_poll("4", created_at=""),
        )
    assert_rows_equal(run_volume_monitor(), [(at("06-20 10:00"), 6, 3, 1)])


def test_confirmations_join_early_and_late_responses_to_submissions(tmp_path, arrive):
    def run_confirmation_monitor(polls=(), responses=()):
        streams = arrive("form_submissions", *polls), arrive(
            "store_responses", *responses
        )
        return monitoring.monitor_confirmations(*streams, str(tmp_path), "prd").select(
            "submission_id", "order_name"
        )

    early_response = response(1, "form:early", "06-20 10:00")
    assert_rows_equal(
        run_confirmation_monitor(
            [make_poll("late"), make_poll("never")], [early_response]
        ),
        [("late", None), ("never", None)],
    )
    responses = [
        early_response,
        response(2, "form:late", "06-22 10:00"),
        response(3, "form:never", "06-22 10:00:01"),
    ]
    with stop_at("confirmations/commit"), pytest.raises(StreamingQueryException):
        run_confirmation_monitor([make_poll("early"), make_poll("late")], responses)
    assert_rows_equal(
        run_confirmation_monitor(), [("early", "#1"), ("late", "#2"), ("never", None)]
    )


def test_late_arriving_success_resolves_or_retracts_alert(tmp_path, arrive):
    def run_failure_monitor(*responses):
        return monitoring.monitor_failures(
            arrive("store_responses", *responses), str(tmp_path), "prd"
        )

    failures = [
        response(10 * day + i, key, f"06-0{day}", 500)
        for day in (1, 3, 5)
        for i, key in enumerate("ab")
    ]
    assert_rows_equal(
        run_failure_monitor(*failures, failures[0]),
        [(key, 3, at("06-05"), 500, None) for key in "ab"],
    )
    with stop_at("alerts/changes"), pytest.raises(StreamingQueryException):
        run_failure_monitor(
            failures[0],
            response(1, "a", "06-07"),
            response(2, "a", "06-06", None),
            response(3, "b", "06-04"),
        )
    assert_rows_equal(run_failure_monitor(), [("a", 4, at("06-05"), None, at("06-07"))])
