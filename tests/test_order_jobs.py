"""Failure and recovery tests for the order jobs. Truncated responses and logs are synthetic."""

from dataclasses import replace
from datetime import date
from functools import partial

import pytest

from reconflow.jobs import form_orders, marketplace_orders
from reconflow.jobs.ordering import (
    send_queued_requests,
    get_order_outbox,
    get_order_report,
    place_orders,
)
from reconflow.jobs.settlement import settle_in_doubt_requests
from reconflow.plans import accounting
from reconflow.plans.marketplace import ChannelVariant
from reconflow.sinks.outbox import REQUEST_SCHEMA
from reconflow.sinks.stored import read_table
from reconflow.sources import sheets
from reconflow.sources.tables import read_table_stream
from reconflow.streaming.marketplace_orders import process_registration_stream
from tests.inputs import (
    at,
    make_poll,
    make_portal_tables,
    make_registration,
    response,
    table,
    make_variant,
)
from tests.support import SimulatedCrash, assert_rows_equal, stop_at

CATALOG = [
    make_variant(1, "A1|North Imaging"),
    make_variant(2, "A2|Marketplace Direct"),
]


def test_outbox_retries_failures_without_resending_created_orders(
    spark, tmp_path, storefront
):
    requests = spark.createDataFrame(
        [(key, "prd", "order", "{}") for key in "aabc"], REQUEST_SCHEMA
    )
    for sender in (
        storefront.sender(refuse="b", time_out="c"),
        storefront.sender(time_out="c"),
    ):
        outbox = get_order_outbox(spark, str(tmp_path))
        outbox.enqueue(requests)
        outbox.deliver(sender)
    assert storefront.keys() == ["a", "b", "b", "c", "c"]
    assert outbox.requests().count() == 3 and outbox.attempts().count() == 5
    assert_rows_equal(
        outbox.outcomes().drop("body"),
        [("a", 1, True, 201), ("b", 2, True, 201), ("c", 2, False, None)],
    )


def test_outbox_does_not_resend_after_crash_before_persisting_responses(
    spark, tmp_path, storefront
):
    outbox = get_order_outbox(spark, str(tmp_path))
    outbox.enqueue(
        spark.createDataFrame(
            [(key, "prd", "order", "{}") for key in "ab"], REQUEST_SCHEMA
        )
    )
    with stop_at("attempts"), pytest.raises(SimulatedCrash):
        outbox.deliver(storefront.sender())
    outbox.deliver(storefront.sender())
    assert storefront.keys() == ["a", "b"]
    assert_rows_equal(
        outbox.outcomes().drop("body"), [("a", 1, True, 201), ("b", 1, True, 201)]
    )


def test_retried_task_sends_only_unlogged_requests(spark, tmp_path, storefront):
    def send_requests(keys):
        rows = [(f"{key:02}", "prd", "order", "{}", 1, "same delivery") for key in keys]
        requests = spark.createDataFrame(
            rows, f"{REQUEST_SCHEMA}, attempt int, delivery string"
        )
        return sorted(
            row.request_key for row in storefront.sender()(requests).collect()
        )

    send_requests(range(0, 60, 2))
    logs = [
        path for path in (tmp_path / "storefront_receipts").rglob("*") if path.is_file()
    ]
    assert len(logs) == 2
    logs[0].write_text(logs[0].read_text() + '["59", 1, 20')
    assert (
        send_requests(range(60))
        == storefront.keys()
        == [f"{key:02}" for key in range(60)]
    )


def test_in_doubt_requests_are_recorded_and_not_resent(spark, tmp_path, storefront):
    requests = spark.createDataFrame(
        [(key, "prd", "order", "{}") for key in "ab"], REQUEST_SCHEMA
    )
    get_order_outbox(spark, str(tmp_path)).enqueue(requests)
    for _ in range(2):
        send_queued_requests(spark, str(tmp_path), storefront.sender(cut_off="a"))
    assert storefront.keys() == ["a", "b"]
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/in_doubt"), [("a", 1, 201, '{"order": {"id": 1')]
    )


def test_settled_requests_stay_settled_and_are_not_resent(spark, run_on, storefront):
    names = ("kit", "email", "desk1", "desk2", "late")
    inputs = {
        "form_submissions": [
            make_poll(n, n[:4] + "@mail.example", f"K-{n}") for n in names
        ],
        "store_responses": [
            response(i, f"form:{n}", "06-21", body="{") for i, n in enumerate(names)
        ],
        "variant_history": CATALOG,
    }
    orders = [
        {"kit": " k-kit", "name": "#K", "ordered_at": at("06-21")},
        {"email": "kit@mail.example", "name": "#other"},
        {"email": "EMAI@mail.example", "name": "#E", "ordered_at": at("06-28")},
        {"email": "desk@mail.example", "name": "#D"},
        {"kit": "K-late", "name": "#late", "ordered_at": at("06-28 00:00:01")},
    ]
    columns = ("request_key", "state", "evidence", "candidates", "store_order_name")
    expected = [
        ("form:kit", "settled", "kit", 1, "#K"),
        ("form:email", "settled", "email", 1, "#E"),
        *((f"form:desk{n}", "ambiguous", "email", 1, None) for n in (1, 2)),
    ]
    first_result = settle_in_doubt_requests(
        run_on(**inputs, **make_portal_tables(*orders))
    )
    assert_rows_equal(
        first_result.requests.select(*columns),
        [*expected, ("form:late", "not_found", None, 0, None)],
    )

    orders += [{"kit": "K-late", "name": "#L"}, {"kit": "K-kit", "name": "#again"}]
    second_run = run_on(**inputs, **make_portal_tables(*orders))
    second_result = settle_in_doubt_requests(second_run)
    output_dir = second_run.folder("doubts")
    assert_rows_equal(
        second_result.requests.select(*columns),
        [*expected, ("form:late", "settled", "kit", 1, "#L")],
    )
    assert (
        "3 are settled, 2 ambiguous and 0 not found"
        in second_result.summary.first().notice
    )
    assert spark.read.csv(f"{output_dir}/report", header=True).count() == 3
    assert_rows_equal(
        read_table(spark, f"{output_dir}/review").select("body"), [("{",)] * 2
    )

    form_orders.sync_form_orders(run_on(**inputs), storefront.sender())
    assert storefront.keys() == ["form:desk1", "form:desk2"]


def test_place_orders_does_not_resend_after_malformed_success_response(
    spark, tmp_path, storefront
):
    outbox = get_order_outbox(spark, str(tmp_path))
    requests = spark.createDataFrame(
        [(key, "prd", "order", "{}") for key in "ab"], REQUEST_SCHEMA
    )
    place_orders(outbox, requests, storefront.sender(cut_off="a", refuse="b"))
    outcomes = place_orders(outbox, requests, storefront.sender())
    assert storefront.keys() == ["a", "b", "b"]
    assert_rows_equal(
        outcomes.select("request_key", "created"), [("a", False), ("b", True)]
    )


def test_form_sync_recovers_from_crash_without_duplicates(spark, run_on, storefront):
    polls = [
        make_poll("new", kit="k1"),
        make_poll("refused"),
        make_poll("unknown", clinic="Elsewhere"),
        make_poll("blank", email=""),
    ]
    inventory = [
        {"sheet_row": row, "kit_code": " K1", "device_id": f"00{row}"} for row in (2, 3)
    ]
    run = run_on(
        form_submissions=polls, variant_history=CATALOG, kit_inventory=inventory
    )
    sync_orders = partial(form_orders.sync_form_orders, run)
    output_dir = run.folder("form_orders")

    with stop_at("notice"), pytest.raises(SimulatedCrash):
        sync_orders(storefront.sender(refuse=["refused"]))
    result = sync_orders(storefront.sender())

    assert storefront.keys() == ["form:new", "form:refused", "form:refused"]
    assert storefront.received()[-1]["order"]["customer"]["first_name"] == "Mary ann"
    created_rows = [
        ("#form:new", "MARY ANN", "002"),
        ("#form:new", "MARY ANN", "003"),
        ("#form:refused", "MARY ANN", ""),
    ]
    columns = ("order_name", "first_name", "sample_number")
    assert_rows_equal(result.report.select(*columns), created_rows)
    assert_rows_equal(
        get_order_report(spark, output_dir, accounting.FORM_REPORT_COLUMNS)
        .read()
        .select(*columns),
        [*created_rows, ("", "MARY ANN", "")],
    )
    assert_rows_equal(
        read_table(spark, f"{output_dir}/rejected"),
        [("unknown", "no_variant"), ("blank", "no_email")],
    )
    assert_rows_equal(
        read_table(spark, f"{output_dir}/notice").drop("notice"),
        [("form", 4, 3, 1, 2, 2, 0)],
    )


def test_order_from_crashed_run_is_reported_after_portal_sync(
    spark, run_on, storefront
):
    inputs = {"form_submissions": [make_poll("1")], "variant_history": CATALOG}
    with stop_at("report_ledger"), pytest.raises(SimulatedCrash):
        form_orders.sync_form_orders(run_on(**inputs), storefront.sender())
    next_run = run_on(
        **inputs, **make_portal_tables({"email": "1@mail.example", "name": "#form:1"})
    )
    assert_rows_equal(
        form_orders.sync_form_orders(next_run, storefront.sender()).report, []
    )
    report = get_order_report(
        spark, next_run.folder("form_orders"), accounting.FORM_REPORT_COLUMNS
    ).read()
    assert_rows_equal(report.select("order_name", "last_name"), [("#form:1", "O'NEIL")])
    assert storefront.keys() == ["form:1"]


def test_review_submissions_applies_each_disposition_rule(spark, run_on):
    cases = [
        (make_poll("by_kit", kit=" k1 "), "synced"),
        (make_poll("by_email"), "synced"),
        (make_poll("unnamed_order"), "requested"),
        (make_poll("blank_kits", kit=" "), "requested"),
        (
            make_poll(
                "old_claim",
                "again@mail.example",
                "K2",
                created_at="2023-05-02 09:00:00",
            ),
            "synced",
        ),
        (make_poll("repeat", "again@mail.example", "K9"), "synced"),
        (make_poll("order_too_old", kit="K3"), "requested"),
        (make_poll("on_the_edge", created_at="2023-05-31 16:30:00"), "too_old"),
        (make_poll("typo", clinic="nort imaging"), "requested"),
        (make_poll("elsewhere", clinic="Elsewhere"), "no_variant"),
        (make_poll("trial", "", clinic="Test"), "test"),
        (make_poll("deleted", status="DELETED"), "inactive"),
        (make_poll("redraw", form_id="700300", status=None), "other_form"),
        (make_poll("undated", created_at=None), "bad_time"),
    ]
    portal_tables = make_portal_tables(
        {"email": "other@mail.example", "kit": "K1"},
        {"email": " BY_EMAIL@mail.example", "name": "#1", "cancelled": True},
        {"email": "unnamed_order@mail.example", "kit": ""},
        {"kit": "k2", "ordered_at": at("05-01")},
        {"kit": "K3", "ordered_at": at("04-30 23:59:59")},
    )
    run = run_on(
        form_submissions=[row for row, _ in cases],
        variant_history=CATALOG,
        **portal_tables,
    )
    dispositions = form_orders.review_submissions(run)
    assert_rows_equal(
        dispositions.drop("form_id"),
        [(row["id"], disposition) for row, disposition in cases],
    )
    assert_rows_equal(
        read_table(spark, run.folder("review")).select("submission_id", "answers"),
        [
            (row["id"], row["answers"])
            for row, disposition in cases
            if disposition in ("no_variant", "bad_time")
        ],
    )


def test_marketplace_batches_resume_after_crash(spark, run_on, storefront):
    registrations = [
        make_registration(2, "10"),
        make_registration(3, "9", "PENDING"),
        make_registration(4, "2"),
        make_registration(5, "1"),
    ]
    registrations += [
        make_registration(6, " 09"),
        make_registration(7, "x"),
        make_registration(8, "10"),
        make_registration(9, "11"),
    ]
    run = run_on(market_registrations=registrations, variant_history=CATALOG)
    sender = storefront.sender()
    output_dir = run.folder("marketplace")
    run_batch = partial(
        marketplace_orders.order_marketplace_batch, run, sender, batch_size=2
    )

    assert_rows_equal(
        run_batch(start=2).report,
        [(2, 2, "#market:2", "lea", "MOSS", "Row4@mail.example", "today")],
    )
    with stop_at("cursor"), pytest.raises(SimulatedCrash):
        run_batch(resume=True)
    assert_rows_equal(
        run_batch(resume=True).report.select("user_number"), [(9,), (10,)]
    )
    assert_rows_equal(run_batch(resume=True).report.select("user_number"), [(11,)])

    assert storefront.keys() == ["market:10", "market:11", "market:2", "market:9"]
    report = get_order_report(
        spark, output_dir, accounting.MARKET_REPORT_COLUMNS
    ).read()
    assert_rows_equal(
        report.select("email"), [(f"Row{row}@mail.example",) for row in (2, 4, 6, 9)]
    )
    assert_rows_equal(
        read_table(spark, f"{output_dir}/rejected").select("sheet_row", "reason"),
        [(7, "invalid_user_number")],
    )


def test_resume_skips_no_buyers_and_rerun_reports_no_new_orders(
    spark, tmp_path, run_on, storefront
):
    def run_batch(user_6_status, sender, **options):
        registrations = [
            make_registration(2, "5"),
            make_registration(3, "6", user_6_status),
            make_registration(4, "7"),
        ]
        run = run_on(market_registrations=registrations, variant_history=CATALOG)
        result = marketplace_orders.order_marketplace_batch(run, sender, **options)
        return tuple(result.summary.select("attempted", "created", "failed").first())

    assert run_batch(
        "PENDING", storefront.sender(time_out=["5"]), start=5, batch_size=2
    ) == (1, 0, 1)
    table(spark, "market_registrations", [make_registration(9, "1")]).write.parquet(
        f"{tmp_path}/feed"
    )
    late_registrations = read_table_stream(
        spark, "market_registrations", f"{tmp_path}/feed"
    )
    outbox = process_registration_stream(
        late_registrations, ChannelVariant(2, 900), run_on()
    )

    assert run_batch("REGISTERED", storefront.sender(), resume=True, batch_size=1) == (
        4,
        4,
        0,
    )
    assert run_batch("REGISTERED", storefront.sender()) == (0, 0, 0)
    assert storefront.keys() == [f"market:{number}" for number in (1, 5, 5, 6, 7)]
    assert_rows_equal(
        outbox.requests().select("user_number", "run_number"),
        [(1, None), (5, 1), (6, 2), (7, 2)],
    )
    report = get_order_report(
        spark, f"{tmp_path}/prd/marketplace", accounting.MARKET_REPORT_COLUMNS
    ).read()
    created_rows = [(f"#market:{number}", "lea") for number in (1, 5, 6, 7)]
    assert_rows_equal(
        report.select("order_name", "first_name"), [("", "lea"), *created_rows]
    )


def test_failed_request_is_not_retried_after_buyer_cancels(run_on, storefront):
    for status in ("REGISTERED", "CANCELLED"):
        run = run_on(
            market_registrations=[make_registration(2, "5", status)],
            variant_history=CATALOG,
        )
        marketplace_orders.order_marketplace_batch(
            run, storefront.sender(refuse="5"), resume=True
        )
    assert storefront.keys() == ["market:5"]


def test_csv_registrations_are_deferred_until_variant_exists(
    spark, tmp_path, run_on, storefront
):
    csv_path = tmp_path / "sheet.csv"
    csv_path.write_text(
        "User Number,Status,First Name,Last Name,Email\n7,REGISTERED,,,\n"
    )
    sources = {"market_registrations": sheets.read_registrations(spark, str(csv_path))}
    for catalog, unmatched_count in ((CATALOG, 1), ([{**CATALOG[1], "env": "dev"}], 0)):
        run = replace(run_on(store="dev", variant_history=catalog), sources=sources)
        result = marketplace_orders.order_marketplace_batch(
            run, storefront.sender(), resume=True
        )
        assert_rows_equal(
            result.summary.select("due", "unmatched"), [(1, unmatched_count)]
        )
    assert [request["order"]["test"] for request in storefront.received()] == [True]


def test_backfill_overwrites_only_the_replayed_date_partition(spark, run_on):
    run_dates = date(2023, 6, 29), date(2023, 6, 30)
    pending_summary = form_orders.backfill(
        run_on(form_submissions=[make_poll("1")]), *run_dates
    )
    assert_rows_equal(pending_summary, [("1", *run_dates, 2)])
    empty_run = run_on()
    form_orders.backfill(empty_run, run_dates[1], run_dates[1])
    partitions = (
        read_table(spark, empty_run.folder(f"pending/run_date={day}"))
        for day in run_dates
    )
    assert [df.count() for df in partitions] == [1, 0]
