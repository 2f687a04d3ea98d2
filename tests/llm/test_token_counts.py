from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import substring_index

from reconflow.llm import token_counts
from tests.support import assert_rows_equal


def compute_expected_counts(
    file_name: str, ids: list[int], separator: int
) -> list[tuple]:
    rows, start = [], 0
    for i, token in enumerate(ids):
        if token == separator:
            rows.append((file_name, len(rows), start, i - start, True))
            start = i + 1
    return rows + [(file_name, len(rows), start, len(ids) - start, False)] * (
        start < len(ids)
    )


def run_token_counts(spark, input_dir: Path, *args):
    counts_df = token_counts.count_tokens(spark, str(input_dir), *args)
    return counts_df.withColumn("file", substring_index("file", "/", -1))


@pytest.mark.parametrize(
    "dtype, separator, block_tokens",
    [("<u2", 0x0101, 1), ("<u2", 1, 7), (">u4", 256, 10**10)],
)
def test_counts_match_sequential_scan_of_each_file(
    spark, tmp_path, monkeypatch, dtype, separator, block_tokens
):
    monkeypatch.setattr(token_counts, "STRETCH_BLOCKS", 3)
    files = {
        "mixed": np.random.default_rng(0).choice([0, 1, 256, 0x0101, 9], 300).tolist(),
        "one long ü 100%.bin": [9] * 500 + [separator],
        "no separator": [9] * 30,
        "separators": [separator] * 15,
        "empty": [],
    }
    (tmp_path / "nested").mkdir()
    for name, ids in files.items():
        (tmp_path / "nested" / name).write_bytes(
            np.array(ids, dtype).tobytes() + b"\x01"
        )
    expected = [
        row
        for name, ids in files.items()
        for row in compute_expected_counts(name, ids, separator)
    ]
    assert_rows_equal(
        run_token_counts(spark, tmp_path, separator, dtype, block_tokens), expected
    )


def test_handles_empty_directory_and_rejects_out_of_range_separator(spark, tmp_path):
    assert_rows_equal(run_token_counts(spark, tmp_path, 0), [])
    with pytest.raises(ValueError):
        run_token_counts(spark, tmp_path, 1 << 16)
