"""String similarity based on edit distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, levenshtein, lit

from reconflow.functions.columns import ColumnOrName, int_divide


def edit_score(
    first: ColumnOrName, second: ColumnOrName, distance: Column | None = None
) -> Column:
    """Return ``100 * (1 - Levenshtein distance / max length)``, rounded half up.

    An empty or null string scores 0. Pass ``distance`` if it is already computed.
    """
    distance = levenshtein(first, second) if distance is None else distance
    return score_from_distance(distance, greatest(F.length(first), F.length(second)))


def score_from_distance(distance: Column, max_length: Column) -> Column:
    """Compute :func:`edit_score` from the edit distance and the longer string's length."""
    length = max_length.cast("bigint")
    score = int_divide(
        201 * length - 200 * distance.cast("bigint"), 2 * greatest(length, lit(1))
    )
    return coalesce(score.cast("int"), lit(0))
