"""Rollup aggregations with subtotals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, grouping, lit, when

ALL = "all"


def rollup_with_subtotals(
    df: DataFrame, levels: Mapping[str, str], **measures: Column
) -> DataFrame:
    """Roll up measures over non-null string columns, ordered from coarsest to finest grain.

    ``levels`` maps each column to the ``level`` label of the rows aggregated at that grain; the
    grand total is labeled 'total'. Columns that a level does not group by are filled with 'all'.
    """
    level_labels = (
        when(grouping(name) == 0, level) for name, level in reversed(levels.items())
    )
    totals = df.rollup(*levels).agg(
        coalesce(*level_labels, lit("total")).alias("level"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return totals.select("level", *levels, *measures).fillna(ALL, list(levels))
