import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from reconflow import cli
from reconflow.jobs import intake
from reconflow.session import pickle_module_by_value
from reconflow.settings import DEFAULTS, Settings
from reconflow.sinks.stored import read_table
from reconflow.sources.tables import SCHEMAS
from reconflow.streaming import feeds
from tests.inputs import (
    make_arrow_table,
    at,
    make_poll,
    price,
    make_registration,
    response,
    table,
    make_variant,
    write_tables,
)

pickle_module_by_value(__name__)


@pytest.fixture
def command(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        form_submissions=[make_poll("1", clinic="North Img")],
        price_history=[
            price("A1", "North Imaging", "60"),
            price("A1", "North Imaging", "0", "legacy"),
        ],
        variant_history=[make_variant(1, "A2|Marketplace Direct")],
        market_registrations=[make_registration(2, "7"), make_registration(3, "8")],
        store_responses=[response(1, "market:7", "06-01")],
    )

    def run(*argv: str) -> str:
        args = cli.parse_arguments(
            [*argv, "--input", input_dir, "--output", f"{tmp_path}/out"]
        )
        return args.action(spark, args)

    return run


def test_dry_run_writes_state_to_separate_directory(command, tmp_path):
    assert "1 were created and 1 failed" in command("marketplace", "--store", "prd")
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["dry_run"]


def test_daily_command_uses_settings_file(command, tmp_path):
    (tmp_path / "settings.json").write_text(
        '{"match_scorer": "weighted", "match_threshold": 85}'
    )
    options = (
        "--store",
        "new",
        "--run-at",
        "2023-06-30",
        "--settings",
        f"{tmp_path}/settings.json",
    )
    assert command("daily", *options) == "1 submissions requested."


def test_form_orders_reads_pages_and_inventory_export(spark, command, tmp_path):
    submission = make_poll(
        "9", kit="k1", clinic="Marketplace Direct", fetched_at="2023-06-21 00:00:00"
    )
    submission["answers"] = json.loads(submission["answers"])
    pages_path = tmp_path / "page.json"
    export_path = tmp_path / "kits.csv"
    pages_path.write_text(json.dumps({"content": [submission]}))
    export_path.write_text(
        "Sheet Row,Kit_Code,Device_ID,ReturnShipping,ExpDate\n2,K1,007,,\n"
    )
    source_args = ("--pages", str(pages_path), "--inventory-export", str(export_path))
    message = command(
        "form-orders", "--store", "prd", "--run-at", "2023-06-30", *source_args
    )
    report_path = f"{tmp_path}/out/dry_run/prd/form_orders/report"
    assert report_path in message
    assert spark.read.csv(report_path, header=True).select(
        "sample_number"
    ).collect() == [("007",)]


def test_review_reads_merged_submissions(spark, command, tmp_path):
    polls = [make_poll("8"), make_poll("9"), make_poll("9", fetched_at=at("06-22"))]
    intake.upsert_polls(table(spark, "form_submissions", polls), f"{tmp_path}/loaded")
    merged_args = ("--merged", f"{tmp_path}/loaded")
    assert (
        command("review", "--store", "prd", *merged_args) == "2 submissions assessed."
    )


def refuse(request: dict) -> tuple[int, str]:
    return 422, request["document"]


def test_live_run_uses_configured_connection_count(command, tmp_path):
    live_args = ("--sender", f"{__name__}:refuse", "--connections", "1")
    assert "0 were created and 2 failed" in command(
        "marketplace", "--store", "prd", *live_args
    )
    (receipt_log,) = (tmp_path / "out" / "prd" / "receipts").glob("*/*/0/*")
    assert len(receipt_log.read_text().splitlines()) == 2


@pytest.mark.parametrize("stream", feeds.STREAMS)
def test_follow_streams_from_table_directories(spark, tmp_path, stream):
    tables = {
        "form_submissions": [make_poll("1")],
        "price_history": [price("A1", "North Imaging", "60")],
        "variant_history": [make_variant(1, "A2|Marketplace Direct")],
        "market_registrations": [make_registration(2, "7")],
        "store_responses": [
            response(response_id, "form:1", "06-21", 500) for response_id in range(3)
        ],
    }
    for name in SCHEMAS:
        (tmp_path / f"{name}.parquet").mkdir()
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            tmp_path / f"{name}.parquet" / "0",
        )
    path_args = ("--input", str(tmp_path), "--output", f"{tmp_path}/out")
    args = cli.parse_arguments(
        [
            "follow",
            "--stream",
            stream,
            "--store",
            "prd",
            "--run-at",
            "2023-06-30",
            *path_args,
        ]
    )
    assert args.action(spark, args) == f"1 rows in {stream}."


def test_query_command_writes_named_query_result(spark, command, tmp_path):
    assert command("query", "--name", "products.latest_prices") == "2 rows stored."
    assert read_table(spark, f"{tmp_path}/out").count() == 2


def test_settings_keep_defaults_and_reject_unknown_keys():
    product = {
        "name": "mini",
        "title": "Mini",
        "sku": "M",
        "barcode": "1",
        "list_price": 9.99,
    }
    settings = Settings.from_json(
        json.dumps({"products": [product], "address": {"city": "Elsewhere"}})
    )
    assert settings.product_names == ["mini"] and settings.products[
        0
    ].list_price == Decimal("9.99")
    assert (settings.address.city, settings.forms) == ("Elsewhere", DEFAULTS.forms)
    with pytest.raises(TypeError):
        Settings.from_json('{"treshold": 80}')
