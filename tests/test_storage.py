from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from reconflow.sinks.history import VariantHistory
from reconflow.sinks.reports import Report
from reconflow.sinks.stored import (
    KeyedTable,
    AppendOnlyTable,
    read_table,
    replace_partitions,
    replace_table,
)
from tests.inputs import table, make_variant
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    to_multiset,
    count_scanned_rows,
    stop_at,
)

KEY_VALUE_SCHEMA = "key string, value int"


def test_failed_write_preserves_previous_version(spark, tmp_path):
    replace_table(spark.range(2), str(tmp_path))
    failing_df = spark.range(100).filter(assert_true(col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        replace_table(failing_df, str(tmp_path))
    assert_rows_equal(read_table(spark, str(tmp_path)), [(0,), (1,)])
    replace_table(spark.range(7, 8), str(tmp_path))
    assert_rows_equal(read_table(spark, str(tmp_path)), [(7,)])


def test_read_table_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path))


def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    spark, tmp_path
):
    days = [date(2023, 6, day) for day in (1, 2, 3)]
    schema = "day date, value int"
    replace_partitions(
        spark.createDataFrame([(day, 1) for day in days], schema),
        str(tmp_path),
        "day",
        days,
    )
    replace_partitions(
        spark.createDataFrame([(days[1], 2)], schema), str(tmp_path), "day", days[1:]
    )
    assert [read_table(spark, f"{tmp_path}/day={day}").collect() for day in days] == [
        [(1,)],
        [(2,)],
        [],
    ]


def test_append_is_idempotent_for_replayed_commit(spark, tmp_path):
    append_only_table = AppendOnlyTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    before_append_df = append_only_table.read()
    for _ in range(2):
        append_only_table.append(
            spark.createDataFrame([("a", 1)], KEY_VALUE_SCHEMA), commit=0
        )
    assert_rows_equal(append_only_table.read(), [("a", 1)])
    assert_rows_equal(before_append_df, [])


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_every=2
    )
    batches = [({"a": 1, "b": 1, "c": 1}, []), ({"a": None}, ["b"]), ({"b": 3}, ["c"])]
    for upserts, deleted_keys in batches:
        keyed_table.upsert(
            spark.createDataFrame(list(upserts.items()), KEY_VALUE_SCHEMA),
            spark.createDataFrame([(key,) for key in deleted_keys], "key string"),
        )
    assert (tmp_path / "snapshots" / "commit=1").exists()
    assert_rows_equal(keyed_table.read(), [("a", None), ("b", 3)])
    assert_rows_equal(keyed_table.read(before=2), [("a", None), ("c", 1)])
    assert_rows_equal(keyed_table.read(before=1), [("a", 1), ("b", 1), ("c", 1)])


def test_selective_lookup_avoids_full_table_scan(spark, tmp_path):
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        ["key"],
        compact_every=2,
        lookup_by="key",
    )
    input_df = spark.range(600_000).selectExpr("string(id) AS key", "1 AS value")
    keyed_table.upsert(input_df)
    keyed_table.upsert(input_df.filter("key = '7'").withColumn("value", lit(2)))
    keyed_table.upsert(input_df.limit(0), withdraw=input_df.filter("key = '8'"))
    result_df = keyed_table.lookup(spark.range(7, 22).selectExpr("string(id) AS key"))
    assert count_scanned_rows(result_df) < 100_000
    assert_rows_equal(result_df, [("7", 2), *((str(key), 1) for key in range(9, 22))])


def test_lookup_finds_rows_written_without_bucketing(spark, tmp_path):
    input_df = spark.createDataFrame([("a", 1), ("b", 1)], KEY_VALUE_SCHEMA)
    KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).upsert(input_df)
    keyed_table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], lookup_by="key"
    )
    assert_rows_equal(keyed_table.lookup(input_df.filter("key = 'a'")), [("a", 1)])


def test_history_column_names_are_written_uppercase_and_read_lowercase(spark, tmp_path):
    input_df = table(spark, "variant_history", [make_variant(1, "A1|North")])
    VariantHistory(spark, str(tmp_path)).append(input_df)
    result_df = VariantHistory(spark, str(tmp_path)).read()
    assert result_df.columns == input_df.columns and to_multiset(
        result_df
    ) == to_multiset(input_df)
    assert all(
        name.isupper()
        for name in spark.read.parquet(f"{tmp_path}/commit=0/ENV=prd").columns
    )


def test_report_retry_after_crash_writes_csv_exactly_once(spark, tmp_path):
    report = Report(spark, f"{tmp_path}/report", ["note", "value"], identity=["key"])
    input_df = spark.createDataFrame(
        [("a", None, ' "x",\ny'), ("a", 2, None), ("b", None, None)],
        f"{KEY_VALUE_SCHEMA}, note string",
    )
    with stop_at("report/commit"), pytest.raises(SimulatedCrash):
        report.append(input_df)
    report.append(input_df)
    assert_rows_equal(report.read(), [(' "x",\ny', ""), ("", "2"), ("", "")])
    assert all(
        part_file.read_text().startswith("note,value\n")
        for part_file in Path(report.path).glob("commit=*/*.csv")
    )
