"""Builders for test input rows and tables. All people, clinics and orders are synthetic."""

from __future__ import annotations

import json
import re
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reconflow.sources.tables import SCHEMAS

RUN_AT = datetime(2023, 6, 30, 16, 30)
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text: str) -> datetime:
    """Parse a string such as '06-30 16:30' as a datetime in 2023."""
    return datetime.fromisoformat(f"2023-{text}")


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    fields = [
        (column, _ARROW_TYPES[data_type])
        for column, data_type in map(str.split, re.split(", ", SCHEMAS[name]))
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are written with no rows."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def answers(**fields: object) -> str:
    entries = ({"name": name, "answer": answer} for name, answer in fields.items())
    return json.dumps(dict(enumerate(entries, start=1)))


def make_poll(
    id: str,
    email: str | None = None,
    kit: str | None = None,
    clinic: str = "North Imaging",
    **overrides,
) -> dict:
    answers_json = answers(
        patientsName={"first": "mary ann", "last": "o'neil"},
        patientsEmail=f"{id}@mail.example" if email is None else email,
        imagingCenters=clinic,
        kitCode25=kit,
    )
    defaults = {
        "form_id": "700100",
        "status": "ACTIVE",
        "created_at": "2023-06-20 10:00:00",
    }
    return {
        "id": id,
        "answers": answers_json,
        "fetched_at": at("06-21"),
        **defaults,
        **overrides,
    }


def make_portal_tables(*orders: dict) -> dict[str, list[dict]]:
    """Build the six portal tables from order dicts (email, kit, name, ordered_at, cancelled)."""
    tables = {name: [] for name in SCHEMAS if name.startswith("portal_")}
    for row_id, order in enumerate(orders, start=1):
        user = {"first_name": "Ada", "last_name": "Lane", "internal_test": False}
        tables["portal_users"].append(
            {"id": row_id, "email": order.get("email"), **user}
        )
        tables["portal_orders"].append(
            {
                "id": row_id,
                "customer_id": row_id,
                "order_number": f"LP{row_id}",
                "ordered_at": order.get("ordered_at", at("06-22")),
                "cancelled": order.get("cancelled", False),
            }
        )
        tables["portal_order_sources"].append(
            {"order_id": row_id, "order_number": order.get("name")}
        )
        tables["portal_line_items"].append({"id": row_id, "order_id": row_id})
        tables["portal_fulfillments"].append({"line_item": row_id, "kit_id": row_id})
        tables["portal_kits"].append({"id": row_id, "code": order.get("kit")})
    return tables


def price(
    account_id: str,
    account_name: str | None,
    amount: str | None,
    product: str = "standard",
    when: str = "06-25 09:00:00",
) -> dict:
    return {
        "account_id": account_id,
        "account_name": account_name,
        "product_short_name": product,
        "price": amount and Decimal(amount),
        "update_ts": f"2023-{when}",
    }


def make_variant(
    id: int, title: str, product: str = "standard", when: str = "06-01 16:00:00"
) -> dict:
    return {
        "id": id,
        "product_id": 900,
        "title": title,
        "sku": f"SKU-{product}",
        "price": Decimal("50.00"),
        "update_ts": f"2023-{when}",
        "env": "prd",
        "product_short_name": product,
    }


def make_registration(
    sheet_row: int, user_number: str | None, status: str = "REGISTERED"
) -> dict:
    person = {
        "first_name": "lea",
        "last_name": "MOSS",
        "email": f"Row{sheet_row}@mail.example",
    }
    return {
        "sheet_row": sheet_row,
        "user_number": user_number,
        "status": status,
        **person,
    }


def make_order_body(id: int, **fields: object) -> str:
    order = {
        "id": id,
        "name": f"#{id}",
        "created_at": "2023-06-30T16:31:00-07:00",
        **fields,
    }
    return json.dumps({"order": order})


def response(
    id: int, key: str | None, when: str, status: int | None = 201, **overrides
) -> dict:
    defaults = {
        "received_at": at(when),
        "status_code": status,
        "body": make_order_body(id),
    }
    return {
        "response_id": id,
        "env": "prd",
        "kind": "create_order",
        "request_key": key,
        **defaults,
        **overrides,
    }


def make_listing_page(id: int, *products: tuple[int, str, object]) -> dict:
    records = [
        dict(zip(("id", "product_type", "tags"), product)) for product in products
    ]
    return response(
        id,
        None,
        "06-30",
        200,
        kind="list_products",
        body=json.dumps({"products": records}),
    )
