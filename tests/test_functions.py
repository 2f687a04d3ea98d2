from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col

from reconflow.functions import json_text, text, times
from reconflow.functions.similarity import edit_score
from reconflow.functions.weighted import weighted_score
from tests import brute_force

NO_BREAK_SPACE = chr(0xA0)
WIDE_SPACE = chr(0x3000)
ZERO_WIDTH_SPACE = chr(0x200B)

CASES = {
    "strip": (
        text.strip,
        {
            f"\t{NO_BREAK_SPACE}a b{WIDE_SPACE}\r\n": "a b",
            ZERO_WIDTH_SPACE: ZERO_WIDTH_SPACE,
            " ": "",
        },
    ),
    "normalize_key": (
        text.normalize_key,
        {" kit1\n": "KIT1", "straße": "STRASSE", "\t": None, None: None},
    ),
    "normalize_email": (
        text.normalize_email,
        {" Éva@Mail.Example ": "éva@mail.example", "": None},
    ),
    "mailbox": (
        text.mailbox,
        {"ada_lane.7@a.example": "adalane7", "@a.example": None, "ada": "ada"},
    ),
    "sentence_case": (
        text.sentence_case,
        {"MARY ANN": "Mary ann", "O'NEIL": "O'neil", "": "", None: None},
    ),
    "fold": (
        text.fold,
        {" Río -- 3D/4D|panel_plus!": "río 3d 4d panel_plus", "???": "", None: None},
    ),
    "fold_sorted": (text.fold_sorted, {"b, A b": "a b b", "-": ""}),
    "grams": (
        lambda c: text.grams(c, 2),
        {"a🙂a🙂": ["a🙂", "🙂a"], "a\nb": ["a\n", "\nb"], "a": []},
    ),
    "title_name": (
        lambda c: text.parse_title_account(c)["account_name"],
        {"7 | North ": "NORTH", "7|A|B": "A", "7|": "", "7": None},
    ),
    "whole_number": (
        text.whole_number,
        {
            " 007 ": 7,
            "9" * 18: 10**18 - 1,
            **dict.fromkeys(["1" * 19, "+7", "7.0", "٣", "x", ""]),
        },
    ),
    "money": (text.money, {"12.5": Decimal("12.50"), "free": None, "1" * 11: None}),
    "read_time": (
        times.read_time,
        {
            "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
            "2023-06-01 10:00:00.5": datetime(2023, 6, 1, 10, 0, 0, 500_000),
            **dict.fromkeys(
                ["2023-02-30 10:00:00", "2023-06-01", "0000-01-01 00:00:00", ""]
            ),
            **dict.fromkeys(
                ["2023-06-01 10:00:00\n", "2023-06-01 10:00:60", "2023-06-01T10:00:00"]
            ),
        },
    ),
    "hour_start": (
        lambda c: times.hour_start(times.read_time(c)),
        {
            "2023-03-12 02:59:59.9": datetime(2023, 3, 12, 2),
            "1960-01-01 00:30:00": datetime(1960, 1, 1),
        },
    ),
    "read_sheet_date": (
        times.read_sheet_date,
        {
            "2024-02-29": date(2024, 2, 29),
            "6/1/2023": date(2023, 6, 1),
            **dict.fromkeys(
                ["2/29/2023", "13/1/2023", "2023-6-1", "6/1/23", "2023-06-01 x"]
            ),
        },
    ),
    # Synthetic inputs, including intentionally malformed JSON.
    "members": (
        lambda c: json_text.parse_object(c, "a string").a,
        {
            ' {"a": "x"}\n': "x",
            '{"a": {"b": [1, true]}}': '{"b":[1,true]}',
            **dict.fromkeys(
                ['{"a": "x"', '{"a": "x"} y', '{"a": "x"},{}', '{"a": "x"}]} y']
            ),
            **dict.fromkeys(
                [
                    '[{"a": "x"}]',
                    "{'a': 'x'}",
                    '{"a": "x", "b": oops}',
                    '{"a": NaN}',
                    "",
                ]
            ),
        },
    ),
    "object_array": (
        lambda c: json_text.object_array(c, "a string").a,
        {
            '[{"a": 1}, "text", [2], {"a": "y"}]': ["1", None, None, "y"],
            "[]": [],
            '{"a": 1}': None,
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_column_function(spark, name):
    column_fn, expected = CASES[name]
    input_df = spark.createDataFrame([(value,) for value in expected], "given string")
    assert dict(input_df.select("given", column_fn(col("given"))).collect()) == expected


def test_time_differences_ignore_session_timezone_and_truncate_to_whole_units(spark):
    pairs = [
        ("2023-03-11 23:59:59.9", "2023-03-12 00:00:00.1"),
        ("2023-03-12 04:00:00", "2023-03-12 01:00:00"),
    ]
    a, b = times.read_time("a"), times.read_time("b")
    df = spark.createDataFrame(pairs, "a string, b string")
    actual = df.select(times.seconds_between(a, b), times.days_apart(a, b)).collect()
    assert actual == [(1, 1), (-3 * 3600, 0)]


def test_similarity_scores_match_brute_force(spark):
    rng = Random(0)
    words = ["north", "nord", "imaging", "img", "río", "a", "center", "x" * 70]
    texts = [" ".join(rng.choices(words, k=rng.randrange(5))) for _ in range(600)]
    pairs = [
        ("abcdefghij", "abcdefghix"),
        ("abcdefgh", "abcdefgx"),
        (None, "a"),
        (None, None),
    ]
    pairs += zip(texts[::2], texts[1::2])
    df = spark.createDataFrame(pairs, "a string, b string")
    scored_rows = df.select(
        "a", "b", edit_score("a", "b"), weighted_score("a", "b")
    ).collect()
    assert [row[2] for row in scored_rows[:4]] == [90, 88, 0, 0]
    for a, b, actual_edit_score, actual_weighted_score in scored_rows:
        assert (actual_edit_score, actual_weighted_score) == (
            brute_force.edit_score(a, b),
            brute_force.weighted_score(a, b),
        )
