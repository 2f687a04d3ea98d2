import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count_if, least, lit

from reconflow.llm import arrays, tiles
from reconflow.llm.frames import bounded_sample, materialize_to_parquet
from reconflow.llm.words import blank_separated, split_words
from reconflow.session import get_shared_dir
from tests.support import to_multiset

TEXTS = st.lists(
    st.none() | st.text("aAbÉé🙂\0 \n ", max_size=12), min_size=1, max_size=5
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, ngram_size):
    words = split_words(pa.array(texts, pa.string()), blank_separated)
    matches_by_text = [list(re.finditer(r"[^ \n]+", text or "")) for text in texts]
    assert list(zip(words.start, words.start + words.length)) == [
        match.span() for matches in matches_by_text for match in matches
    ]
    ngrams = [
        tuple(match[0].encode().lower() for match in matches[i : i + ngram_size])
        for matches in matches_by_text
        for i in range(max(len(matches) - ngram_size + 1, bool(matches)))
    ]
    hashes = words.ngrams(ngram_size)[1].tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_ragged_arrays_round_trip_through_sliced_arrow_arrays():
    values = np.arange(6, dtype="<u4")
    lengths = np.array([2, 0, 3, 1])
    binary_result = arrays.from_binary(arrays.to_binary(values, lengths)[1:3], "<u4")
    list_result = arrays.from_list_array(arrays.to_list_array(values, lengths)[1:3])
    for actual in (binary_result, list_result):
        assert [part.tolist() for part in actual] == [[2, 3, 4], [0, 3]]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        to_multiset(bounded_sample(spark.range(0, 900, 1, n), col("id"), 40))
        for n in (1, 5)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40


def test_materialized_dataframe_reads_from_shared_dir(spark):
    df = materialize_to_parquet(spark.range(3), "numbers")
    shared_dir = get_shared_dir(spark).split(":")[-1].lstrip("/")
    assert df.count() == 3 and all(shared_dir in path for path in df.inputFiles())


def test_each_pair_of_skewed_key_is_assigned_to_one_bounded_tile(spark):
    df = spark.range(90).withColumn("key", least(col("id") % 6, lit(1)))
    self_join_rows = tiles.assign_self_join_tiles(
        df, ["key"], col("id"), 20, crowd=lit(0)
    ).collect()
    pairs = [
        (a.id, b.id)
        for a in self_join_rows
        for b in self_join_rows
        if a.id < b.id
        and (a.key, a.tile_row, a.tile_column) == (b.key, b.tile_row, b.tile_column)
        and {a.part, b.part} == {a.tile_row, a.tile_column}
    ]
    assert len(pairs) == len(set(pairs)) == (15 * 14 + 75 * 74) // 2

    is_left = col("id") < 45
    cross_join_df = tiles.assign_cross_join_tiles(
        df, ["key"], is_left, col("id"), lit(1), limit=10
    )
    tile_sizes = to_multiset(
        cross_join_df.groupBy("key", *tiles.TILE_KEYS).agg(
            count_if(is_left), count_if(~is_left)
        )
    )
    assert sum(a * b for *_, a, b in tile_sizes) == 8 * 7 + 37 * 38
    assert max(a + b for *_, a, b in tile_sizes) < 35


def test_self_join_tiling_skips_pairs_within_dominant_group(spark):
    df = spark.range(5000).withColumn("key", lit(0))
    tiled_df = tiles.assign_self_join_tiles(
        df, ["key"], col("id"), 50, crowd=(col("id") >= 10).cast("int")
    )
    assert tiled_df.count() == 4990 + 10 * (100 + 1)
