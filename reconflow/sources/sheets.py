"""Read CSV exports of manually maintained spreadsheets. Every cell is read as a raw string."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StringType, StructField, StructType

# RFC 4180: quotes are escaped by doubling, and cells may contain padding and line breaks.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

ROW_HEADER = "Sheet Row"
# Mappings from sheet headers to column names.
INVENTORY_HEADERS = {
    "Kit_Code": "kit_code",
    "Device_ID": "device_id",
    "ReturnShipping": "return_shipping",
    "ExpDate": "exp_date",
}
REGISTRATION_HEADERS = {
    "User Number": "user_number",
    "Status": "status",
    "First Name": "first_name",
    "Last Name": "last_name",
    "Email": "email",
}


def read_sheet(
    spark: SparkSession, path: str, header_map: Mapping[str, str], numbered: bool = True
) -> DataFrame:
    """Read ``sheet_row`` and the columns in ``header_map``. Empty cells become null.

    Columns may be in any order and extra ones are ignored. A missing column or a header mismatch
    between files is an error. If ``numbered`` is false, a single-file export may omit the row
    numbers; its rows are then numbered from 2 to account for the header.
    """
    headers = spark.read.options(**CSV_OPTIONS).csv(path).columns
    schema = StructType([StructField(header, StringType()) for header in headers])
    raw_df = spark.read.options(**CSV_OPTIONS).csv(
        path, schema=schema, enforceSchema=False
    )
    requires_row_numbers = numbered or len(raw_df.inputFiles()) > 1
    required_headers = (
        [ROW_HEADER, *header_map] if requires_row_numbers else list(header_map)
    )
    missing_headers = [header for header in required_headers if header not in headers]
    if missing_headers:
        raise ValueError(f"The export at {path} lacks the columns {missing_headers}.")
    row_num = (
        raw_df[ROW_HEADER]
        if ROW_HEADER in headers
        else monotonically_increasing_id() + 2
    )
    renamed_cols = [raw_df[header].alias(name) for header, name in header_map.items()]
    return raw_df.select(row_num.cast("bigint").alias("sheet_row"), *renamed_cols)


def read_inventory(spark: SparkSession, path: str) -> DataFrame:
    return read_sheet(spark, path, INVENTORY_HEADERS)


def read_registrations(spark: SparkSession, path: str) -> DataFrame:
    return read_sheet(spark, path, REGISTRATION_HEADERS, numbered=False)
