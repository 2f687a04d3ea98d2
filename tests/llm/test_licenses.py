import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reconflow.llm import licenses, queries
from reconflow.llm.license_templates import LicenseTemplate, get_common_templates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_parquet_as_dict,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_explain_output, collect_records

MIT = get_common_templates()[0].text
TEMPLATE_INDEX = licenses.TemplateIndex(
    get_common_templates(), min_coverage=0.5, band=24
)
SYMBOLS = st.lists(st.integers(0, 3), min_size=1, max_size=12)


def scan(text: str) -> list[dict]:
    return TEMPLATE_INDEX.scan(pa.array([text]))[0]


def test_each_template_matches_only_itself():
    for template in get_common_templates():
        text = (
            f"🙂 {generate_text(1, 30)} {template.text.upper()} {generate_text(2, 30)}"
        )
        (match,) = scan(text)
        assert (match["license"], match["coverage"]) == (template.license, 1)
        assert text[match["start"] : match["end"]] == template.text.upper().rstrip("./")


def test_edited_license_has_partial_coverage_and_one_span_per_intact_segment():
    words = MIT.split()
    segments = [
        " ".join(part)
        for part in (words[:30], words[30:60], words[70:100], words[101:])
    ]
    text = " ".join(
        [
            segments[0],
            generate_text(3, 15),
            segments[1],
            "…",
            segments[2],
            "x",
            segments[3],
        ]
    )
    (match,) = scan(text)
    assert match["license"] == "MIT" and 0.9 < match["coverage"] < 0.95
    actual = [text[span["start"] : span["end"]] for span in match["spans"]]
    expected = [segments[0], f"{segments[1]} … {segments[2]}", segments[3]]
    assert actual == [segment.strip(",.") for segment in expected]


def test_ignores_fragments_and_unknown_licenses_but_matches_each_repeat():
    assert (
        scan(" ".join(MIT.split()[:40]))
        == scan("Released under the XYZ License 2.0")
        == []
    )
    assert [match["start"] for match in scan("All rights reserved. " * 3)] == [
        0,
        21,
        42,
    ]
    assert [match["coverage"] for match in scan(f"{MIT} {MIT}")] == [1, 1]


@settings(deadline=None, database=None)
@given(SYMBOLS, SYMBOLS, st.integers(-12, 6), st.integers(0, 24))
def test_banded_alignment_matches_reference_smith_waterman(template, words, low, width):
    dp = {}
    for i, a in enumerate(template):
        for j in range(max(0, i + low), min(len(words), i + low + width + 1)):
            diagonal = dp.get((i - 1, j - 1), 0) + (2 if a == words[j] else -1)
            dp[i, j] = max(
                0, diagonal, dp.get((i - 1, j), 0) - 1, dp.get((i, j - 1), 0) - 1
            )
    score, matched = licenses.align_banded(
        np.array(template), np.array(words), low, low + width
    )
    assert score == max(dp.values(), default=0) <= 2 * len(matched)
    remaining = iter(template)
    assert all(words[pos] in remaining for pos in matched)


@settings(deadline=None, database=None)
@given(SYMBOLS)
def test_winnowing_selects_min_hash_per_window(hashes):
    selected = licenses.winnow(np.array(hashes), 4).tolist()
    for start in range(max(1, len(hashes) - 3)):
        assert min(hashes[i] for i in selected if start <= i < start + 4) == min(
            hashes[start:][:4]
        )


def test_handles_edge_case_rows_long_texts_and_ties(spark):
    long_text = generate_text(4, 200_000)
    texts = [*EDGE_CASE_TEXTS, *[f"{long_text} Share and enjoy"] * 2]
    df = with_conflicting_columns(
        make_documents_df(spark, texts, [None] * len(texts)), "license_matches"
    )
    duplicate_templates = [
        LicenseTemplate(name, "share and enjoy") for name in ("first", "second")
    ]
    result_df = licenses.scan_licenses(df, duplicate_templates).select(
        "license_matches.license", "license_matches.start"
    )
    assert_rows_equal(
        result_df,
        [([], [])] * len(EDGE_CASE_TEXTS) + [(["first"], [len(long_text) + 1])] * 2,
    )
    assert_rows_equal(licenses.scan_licenses(make_documents_df(spark, [])), [])


@pytest.mark.parametrize("templates", [[], [LicenseTemplate("short", "two words")]])
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError):
        licenses.scan_licenses(make_documents_df(spark, []), templates)


def test_query_finds_all_license_notices_without_shuffle(spark, sample):
    license_by_keyword = {
        "Apache": "Apache-2.0",
        "BY-NC": "CC-BY-NC-4.0",
        "GNU": "GPL-3.0",
    }
    license_by_keyword |= {
        "rights": "LicenseRef-All-Rights-Reserved",
        "MIT License": "MIT",
    }
    texts = read_parquet_as_dict(sample, "documents")["text"]
    expected = [
        ",".join(
            name for keyword, name in license_by_keyword.items() if keyword in text
        )
        for text in texts
    ]
    result_df = queries.license_findings(spark, sample)
    assert "Exchange" not in get_explain_output(result_df) and len(set(expected)) > 5
    assert [
        row["licenses"] for row in collect_records(result_df.orderBy("doc_id"))
    ] == expected
