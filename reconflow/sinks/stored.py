"""Parquet tables with atomic commits, so an interrupted run cannot leave a partial write.

Every write goes to a staging directory, which is then renamed to ``commit=<number>``. Nothing is
overwritten or deleted. This requires a single writer per table and a file system with atomic
directory renames, such as HDFS, NFS or a cloud store with a hierarchical namespace.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnull, lit, pmod

from reconflow import files
from reconflow.operators.ranking import top_n_per_group
from reconflow.operators.reshape import create_empty_df, add_columns, union_all
from reconflow.operators.skew import skew_join

_COMMIT_COLUMN = "commit"
# Tables with a lookup key are sorted by its hash bucket and use small row groups for data skipping.
_BUCKET_COLUMN = "key_bucket"
_NUM_BUCKETS = 1 << 14
_ROWS_PER_GROUP = 4096


def commits(spark: SparkSession, path: str) -> list[int]:
    """Return the IDs of a table's completed commits in ascending order."""
    name_parts = (name.partition("=") for name in files.list_dir(spark, path))
    return sorted(
        int(commit_id)
        for prefix, _, commit_id in name_parts
        if prefix == _COMMIT_COLUMN
    )


def write_commit(
    spark: SparkSession,
    path: str,
    write_fn: Callable[[str], None],
    commit: int | None = None,
) -> int:
    """Call ``write_fn`` on a staging directory, commit the output, and return the commit ID.

    ``commit`` defaults to the next ID. An existing commit is skipped, so replays are idempotent.
    """
    commit_ids = commits(spark, path)
    if commit is None:
        commit = commit_ids[-1] + 1 if commit_ids else 0
    if commit not in commit_ids:
        staging_dir = _staging_path(path)
        write_fn(staging_dir)
        files.rename(spark, staging_dir, _get_commit_dir(path, commit))
    return commit


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    commit: int | None = None,
) -> DataFrame:
    """Write ``df`` as a new version of the table and read that version back."""
    spark = df.sparkSession
    commit = write_commit(
        spark, path, df.write.partitionBy(list(partition_by)).parquet, commit
    )
    return (
        spark.read.schema(df.schema)
        .parquet(_get_commit_dir(path, commit))
        .select(df.columns)
    )


def replace_partitions(
    df: DataFrame, path: str, column: str, values: Iterable[object]
) -> None:
    """Write a new version of each listed ``<column>=<value>`` table in one pass, even if empty."""
    spark = df.sparkSession
    staging_dir = _staging_path(path)
    df.write.partitionBy(column).parquet(staging_dir)
    staged_partitions = files.list_dir(spark, staging_dir)
    for name in (f"{column}={value}" for value in values):
        if name not in staged_partitions:
            df.drop(column).limit(0).write.parquet(f"{staging_dir}/{name}")
        write_commit(
            spark,
            f"{path}/{name}",
            lambda dest: files.rename(spark, f"{staging_dir}/{name}", dest),
        )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a table written by :func:`replace_table`."""
    commit_ids = commits(spark, path)
    if not commit_ids:
        raise FileNotFoundError(f"No table has been stored at {path}.")
    return spark.read.parquet(_get_commit_dir(path, commit_ids[-1]))


class AppendOnlyTable:
    """An append-only table whose contents are the union of all its commits."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self._partition_by = list(partition_by)
        self._empty = create_empty_df(spark, f"{schema}, {_COMMIT_COLUMN} bigint")
        self.columns = self._empty.columns[:-1]

    def commits(self) -> list[int]:
        return commits(self.spark, self.path)

    def append(self, df: DataFrame, commit: int | None = None) -> int:
        casts = [
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self._empty.dtypes[:-1]
        ]
        df, options = df.selectExpr(*casts), {}
        if _BUCKET_COLUMN in self.columns:
            df = df.hint("rebalance", _BUCKET_COLUMN).sortWithinPartitions(
                _BUCKET_COLUMN
            )
            options = {"parquet.block.row.count.limit": _ROWS_PER_GROUP}
        writer = df.write.options(**options).partitionBy(self._partition_by)
        return write_commit(self.spark, self.path, writer.parquet, commit)

    def read(
        self, commit_ids: Sequence[int] | None = None, with_commit: bool = False
    ) -> DataFrame:
        """Read all commits, or only ``commit_ids``. Later appends do not affect the result."""
        selected_ids = self.commits() if commit_ids is None else commit_ids
        df = self._empty
        if selected_ids:
            reader = self.spark.read.schema(self._empty.schema).option(
                "basePath", self.path
            )
            df = reader.parquet(
                *(_get_commit_dir(self.path, commit) for commit in selected_ids)
            )
        return df.select(self._empty.columns if with_commit else self.columns)


class KeyedTable:
    """A merge-on-read table with one row per key. Upserts write only the changed rows.

    Every ``compact_every`` upserts, the changes are compacted into a full snapshot. Directories
    older than the latest two snapshots are no longer read and may be expired. ``lookup_by`` is the
    key column that :meth:`lookup` uses to find rows without a full scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 20,
        lookup_by: str | None = None,
    ) -> None:
        self.keys = list(keys)
        self._compact_every = compact_every
        self._lookup_by = lookup_by
        schema = f"{schema}, {_BUCKET_COLUMN} int" if lookup_by else schema
        self._snapshots = AppendOnlyTable(spark, f"{path}/snapshots", schema)
        self._changes = AppendOnlyTable(
            spark, f"{path}/changes", f"{schema}, withdrawn boolean"
        )
        self.columns = [
            name for name in self._snapshots.columns if name != _BUCKET_COLUMN
        ]

    def upsert(
        self,
        df: DataFrame,
        withdraw: DataFrame | None = None,
        commit: int | None = None,
    ) -> None:
        """Upsert ``df`` and delete the keys in ``withdraw``. Keys must be unique across both."""
        changes = add_columns(df, withdrawn=False)
        if withdraw is not None:
            changes = union_all(
                changes, add_columns(withdraw.select(self.keys), withdrawn=True)
            )
        commit = self._changes.append(self._bucketed(changes), commit)
        if len(self._parts(commit + 1)[1]) >= self._compact_every:
            self._snapshots.append(self._bucketed(self.read(before=commit + 1)), commit)

    def upserted(self, commit: int) -> DataFrame:
        """Return the rows inserted or updated by ``commit``."""
        return (
            self._changes.read([commit]).filter(~col("withdrawn")).select(self.columns)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state prior to commit ``before``."""
        return self._current(before, lit(True))

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of :meth:`read` whose ``lookup_by`` value appears in ``keys_df``.

        ``keys_df`` is evaluated twice. Its buckets, a bounded list, are pushed down so that Parquet
        skips other row groups. Rows written before the table had a ``lookup_by`` have no bucket and
        are always scanned.
        """
        values = keys_df.select(self._lookup_by).dropna()
        buckets = (
            self._bucketed(values)
            .select(_BUCKET_COLUMN)
            .distinct()
            .toArrow()[_BUCKET_COLUMN]
            .to_pylist()
        )
        in_buckets = expr(
            f"{_BUCKET_COLUMN} IN ({', '.join(map(str, buckets))})"
            if buckets
            else "false"
        )
        candidates = self._current(before, in_buckets, isnull(_BUCKET_COLUMN))
        return skew_join(candidates, values.distinct(), self._lookup_by, "left_semi")

    def _bucketed(self, df: DataFrame) -> DataFrame:
        if not self._lookup_by:
            return df
        return df.withColumn(
            _BUCKET_COLUMN, pmod(F.hash(self._lookup_by), lit(_NUM_BUCKETS))
        )

    def _current(self, before: int | None, *predicates: Column) -> DataFrame:
        """Return the current rows matching any of the disjoint ``predicates``.

        Each predicate gets its own scan, because combining them with OR would prevent pruning.
        """

        def apply_predicates(df: DataFrame) -> DataFrame:
            return union_all(*map(df.where, predicates))

        snapshot_ids, change_ids = self._parts(before)
        changes = apply_predicates(self._changes.read(change_ids, with_commit=True))
        if len(change_ids) > 1:
            changes = top_n_per_group(changes, self.keys, [desc(_COMMIT_COLUMN)])
        upserts = changes.filter(~col("withdrawn")).select(self.columns)
        if not snapshot_ids:
            return upserts
        snapshot = apply_predicates(self._snapshots.read(snapshot_ids)).select(
            self.columns
        )
        return upserts.unionByName(snapshot.join(changes, self.keys, "left_anti"))

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the commit IDs of the latest eligible snapshot, if any, and of later changes."""
        snapshots, changes = (
            [commit for commit in table.commits() if before is None or commit < before]
            for table in (self._snapshots, self._changes)
        )
        return snapshots[-1:], [
            n for n in changes if not snapshots or n > snapshots[-1]
        ]


def _get_commit_dir(path: str, commit: int) -> str:
    return f"{path}/{_COMMIT_COLUMN}={commit}"


def _staging_path(path: str) -> str:
    return f"{path}/_writing-{uuid.uuid4().hex}"
