"""Ingestion tests for API pages, sheets and the portal database. Malformed inputs are synthetic."""

import json
from datetime import date
from threading import Barrier

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from reconflow.jobs import intake
from reconflow.plans import catalog, portal
from reconflow.sinks.history import VariantHistory
from reconflow.sinks.stored import read_table
from reconflow.sources import database, sheets
from reconflow.sources.tables import SCHEMAS, InputTables
from tests.inputs import (
    RUN_AT,
    at,
    make_listing_page,
    make_order_body,
    make_poll,
    make_portal_tables,
    price,
    response,
    table,
    make_variant,
)
from tests.support import assert_rows_equal


@pytest.mark.parametrize("page_per_file", [False, True])
def test_load_pages_loads_valid_pages_and_quarantines_invalid(
    spark, tmp_path, page_per_file
):
    content = [
        {
            "id": "1",
            "form_id": "700100",
            "status": "",
            "answers": {"3": {"answer": "é"}},
        },
        {"id": "2", "form_id": ""},
    ]
    page = json.dumps({"content": content}, indent=1 if page_per_file else None)
    raw_pages = {
        "good": page,
        "cut": page[:-9],
        "empty": '{"content": []}',
        "refusal": '{"message": "Slow down."}',
    }
    (tmp_path / "pages").mkdir()
    for name, text in raw_pages.items():
        (tmp_path / "pages" / name).write_text(text)
    polls_df = intake.load_pages(
        spark, f"{tmp_path}/pages", str(tmp_path), page_per_file
    )
    assert_rows_equal(
        polls_df.select("id", "form_id", "status"),
        [("1", "700100", ""), ("2", "", None)],
    )
    assert (
        json.loads(polls_df.filter("id = '1'").first().answers) == content[0]["answers"]
    )
    quarantined_rows = read_table(spark, f"{tmp_path}/quarantined_pages").collect()
    assert sorted(row.file.rsplit("/")[-1] for row in quarantined_rows) == [
        "cut",
        "refusal",
    ]
    assert (tmp_path / "polls" / "commit=0" / "form=700100").exists()


def test_upsert_polls_keeps_latest_record_regardless_of_load_order(spark, tmp_path):
    oldest = make_poll("1", fetched_at=at("06-01"))
    middle = make_poll("1", fetched_at=at("06-02"), status="DELETED")
    latest = make_poll("1", fetched_at=at("06-03"), status=None)
    for batch in ([middle], [latest, latest, make_poll("2")], [oldest], [latest]):
        merged_df = intake.upsert_polls(
            table(spark, "form_submissions", batch), str(tmp_path)
        )
    assert_rows_equal(
        merged_df.select("id", "status", "first_fetched_at", "last_fetched_at"),
        [
            ("1", None, at("06-01"), at("06-03")),
            ("2", "ACTIVE", at("06-21"), at("06-21")),
        ],
    )
    assert_rows_equal(
        intake.get_submissions_table(spark, str(tmp_path)).upserted(3), []
    )


def test_invalid_submissions_are_rejected_with_reason(spark, tmp_path):
    polls = [
        make_poll("ok"),
        make_poll("blank", email=" "),
        make_poll("cut", answers='{"1'),
        make_poll("late", created_at="soon"),
        make_poll("trial", clinic=" test "),
    ]
    clean_df = intake.clean_polls(
        table(spark, "form_submissions", polls), str(tmp_path)
    )
    assert_rows_equal(
        clean_df.select("submission_id", "first_name"), [("ok", "MARY ANN")]
    )
    rejected_df = read_table(spark, f"{tmp_path}/rejected_submissions")
    assert_rows_equal(
        rejected_df, [("blank", "no_email"), ("cut", "no_email"), ("late", "bad_time")]
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_load_inventory_preserves_values_and_accepts_reordered_columns(
    spark, tmp_path, line_end
):
    lines = [
        "Notes,ExpDate,Sheet Row,Kit_Code,Device_ID,ReturnShipping",
        'x,6/1/2023,2, kt1 ,007 ,"a,""b""\nc"',
        "x,,3, ,008,",
    ]
    (tmp_path / "sheet.csv").write_bytes(line_end.join(lines).encode())
    inventory_df = intake.load_inventory(spark, f"{tmp_path}/sheet.csv", str(tmp_path))
    assert_rows_equal(inventory_df, [(2, "KT1", "007 ", 'a,"b"\nc', date(2023, 6, 1))])
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/uncoded_inventory"),
        [(3, " ", "008", None, None)],
    )


def test_read_inventory_raises_on_missing_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Sheet Row,Kit_Code,Device_ID,ReturnShipping,Expiry\n2,K,,,\n"
    )
    with pytest.raises(ValueError, match="ExpDate"):
        sheets.read_inventory(spark, str(tmp_path))
    (tmp_path / "b.csv").write_text(
        "Sheet Row,Kit_Code,Device_ID,ReturnShipping,ExpDate\n3,K,,,\n"
    )
    with pytest.raises((ValueError, PySparkException, Py4JJavaError)):
        sheets.read_inventory(spark, str(tmp_path)).collect()


def test_registrations_without_row_numbers_are_numbered_by_position(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "User Number,Status,First Name,Last Name,Email\n09,PENDING,,,\n,,,,\nx,,,,\n"
    )
    registrations_df = sheets.read_registrations(spark, str(tmp_path))
    assert_rows_equal(
        registrations_df.filter("user_number IS NOT NULL").select(
            "sheet_row", "user_number"
        ),
        [(2, "09"), (4, "x")],
    )


@pytest.fixture
def embedded_database(spark, tmp_path):
    """Provide in-memory Derby with a JVM time zone that differs from UTC and the session's."""
    java = spark._jvm.java
    original_timezone = java.util.TimeZone.getDefault()
    java.util.TimeZone.setDefault(java.util.TimeZone.getTimeZone("Asia/Kolkata"))
    java.lang.System.setProperty("derby.stream.error.file", str(tmp_path / "derby.log"))
    url = f"jdbc:derby:memory:{tmp_path.name}"
    statement = java.sql.DriverManager.getConnection(
        f"{url};create=true"
    ).createStatement()
    yield database.JdbcConnection(url, slices=5), statement.execute
    java.util.TimeZone.setDefault(original_timezone)


def test_extract_orders_writes_each_recent_order_once(
    spark, tmp_path, embedded_database
):
    connection, execute = embedded_database
    execute(
        "CREATE TABLE portal_orders (id BIGINT, customer_id BIGINT, order_number VARCHAR(9), "
        "ordered_at TIMESTAMP, cancelled BOOLEAN)"
    )
    partition_boundary = at("05-01") + (RUN_AT - at("05-01")) / 5
    order_timestamps = {
        1: at("04-30 23:59:59.999999"),
        2: at("05-01"),
        3: partition_boundary,
        2**60: at("12-01 01:02:03.000004"),
    }
    for order, time in order_timestamps.items():
        execute(
            f"INSERT INTO portal_orders VALUES ({order}, NULL, ' Lé ', '{time}', NULL)"
        )
    execute("INSERT INTO portal_orders VALUES (5, 1, '', NULL, TRUE)")
    for _ in range(2):
        intake.extract_orders(spark, connection, str(tmp_path), RUN_AT)
    expected = [
        (order, None, " Lé ", time, None)
        for order, time in order_timestamps.items()
        if order > 1
    ]
    assert_rows_equal(read_table(spark, f"{tmp_path}/recent_orders"), expected)


def test_read_by_key_preserves_null_and_duplicate_keys(spark, embedded_database):
    connection, execute = embedded_database
    execute("CREATE TABLE links (a BIGINT, b BIGINT)")
    assert_rows_equal(
        database.read_by_key(spark, connection, "links", "a bigint, b bigint"), []
    )
    execute("INSERT INTO links VALUES (1, 1), (1, 1), (NULL, 2), (900, NULL)")
    df = database.read_by_key(spark, connection, "links", "a bigint, b bigint")
    assert_rows_equal(df, [(1, 1), (1, 1), (None, 2), (900, None)])


def test_read_portal_loads_tables_over_jdbc(spark, embedded_database):
    connection, execute = embedded_database
    orders = {"email": "a@mail.example", "kit": "k1", "name": "#1"}, {
        "ordered_at": at("04-30")
    }
    for name, rows in make_portal_tables(*orders).items():
        columns = SCHEMAS[name].replace("string", "VARCHAR(40)").replace("_ntz", "")
        execute(f"CREATE TABLE {name} ({columns})")
        for row in rows:
            sql_literals = {
                k: v if isinstance(v, int) else f"'{v}'"
                for k, v in row.items()
                if v is not None
            }
            values = ", ".join(map(str, sql_literals.values()))
            execute(f"INSERT INTO {name} ({', '.join(sql_literals)}) VALUES ({values})")
    tables = InputTables(
        spark, "unused", database.read_portal(spark, connection, RUN_AT)
    ).portal
    assert_rows_equal(
        portal.with_details(portal.get_non_test_orders(tables), tables),
        [(1, at("06-22"), "LP1", "#1", False, "a@mail.example", None, "K1")],
    )


def test_read_portal_queries_key_bounds_concurrently(spark, monkeypatch):
    table_names = [name for name in SCHEMAS if name.startswith("portal_")]
    barrier = Barrier(len(table_names) - 1, timeout=10)

    def fake_read_by_key(spark, connection, table, schema):
        barrier.wait()
        return table

    monkeypatch.setattr(database, "read_by_key", fake_read_by_key)
    monkeypatch.setattr(database, "read_recent_orders", lambda *_: "portal_orders")
    tables = database.read_portal(spark, database.JdbcConnection("unused"), RUN_AT)
    assert tables == {name: name for name in table_names}


def test_malformed_success_responses_are_quarantined(spark, tmp_path):
    truncated = response(2, "form:2", "06-01", body=make_order_body(2)[:-1])
    responses = [
        response(1, "form:1", "06-01"),
        truncated,
        truncated,
        response(3, "form:3", "06-01", 502, body="<html>"),
    ]
    parsed_df = intake.parse_replies(
        table(spark, "store_responses", responses), str(tmp_path), "prd"
    )
    assert_rows_equal(
        parsed_df.select("created", "order_name"),
        [(True, "#1"), (False, None), (False, None)],
    )
    quarantined_df = read_table(spark, f"{tmp_path}/prd/quarantined_orders")
    assert_rows_equal(
        quarantined_df.select("response_id", "body"), [(2, truncated["body"])]
    )


def test_validate_prices_splits_input_without_dropping_rows(spark, tmp_path):
    rows = [price("A1", "North", "5")] * 2 + [price("A2", "A|B", "0")] * 3
    counts_df = intake.validate_prices(
        table(spark, "price_history", rows), str(tmp_path)
    )
    assert_rows_equal(
        counts_df.select("violation", "copies"),
        [("pipe_in_account", 3), ("bad_price", 3)],
    )
    assert [
        read_table(spark, f"{tmp_path}/{kind}_prices").count()
        for kind in ("sound", "violating")
    ] == [2, 3]


def test_restore_variants_is_idempotent(spark, tmp_path):
    variants = [
        {"id": n, "product_id": 900, "title": "A1|Renamed", "price": "9.5"}
        for n in (1, 2)
    ]
    body = json.dumps({"product": {"product_type": "standard", "variants": variants}})
    responses = [
        response(n, None, "06-02 10:00:00.25", kind="create_product", body=text)
        for n, text in enumerate([body, body[:-3]])
    ]
    inputs = table(spark, "store_responses", responses), table(
        spark, "variant_history", [make_variant(1, "A1|North")]
    )
    for action in ("inserted", "kept"):
        assert_rows_equal(
            intake.restore_variants(*inputs, str(tmp_path)).select("id", "action"),
            [(1, "kept"), (2, action)],
        )
    assert_rows_equal(
        VariantHistory(spark, f"{tmp_path}/merged_variant_history")
        .read()
        .select("title", "update_ts"),
        [("A1|North", "2023-06-01 16:00:00"), ("A1|Renamed", "2023-06-02 10:00:00.25")],
    )
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/quarantined_products").select("response_id"),
        [(1,)],
    )


def test_listings_filters_by_product_ids(spark):
    page = make_listing_page(
        1,
        (1, "standard", "x, b2b"),
        (2, "standard", ["non-b2b"]),
        (3, "standard", None),
    )
    listings_df = catalog.listings(
        table(spark, "store_responses", [page]), product_ids=[1, 2]
    )
    assert_rows_equal(
        listings_df.select("product_id", "tags", "is_b2b"),
        [(1, ["b2b", "x"], True), (2, ["non-b2b"], False)],
    )


def test_variant_history_is_empty_if_missing_and_raises_if_corrupt(spark, tmp_path):
    assert InputTables(spark, str(tmp_path)).variant_history.count() == 0
    (tmp_path / "variant_history.parquet").write_text("not a table")
    with pytest.raises((PySparkException, Py4JJavaError)):
        InputTables(spark, str(tmp_path)).variant_history.count()
