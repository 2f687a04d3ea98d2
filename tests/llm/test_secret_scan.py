"""Tests for secret detection and redaction. All credentials are synthetic."""

import hashlib
import re
import string
from random import Random

import pytest

from reconflow.llm import queries, secret_scan
from reconflow.llm.frames import read_table
from reconflow.llm.secret_samples import generate_training_samples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_parquet_as_dict,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    get_explain_output,
    collect_records,
    sample_dir,
)

RANDOM_KEY = "q7XzR2vK9mWb4TjL8nYc3HdF"
IDENTIFIERS = """getElementsByClassName NullPointerException spark_shuffle_partitions
internationalization MAXIMUM_RETRY_ATTEMPTS /usr/share/applications state-of-the-art-results
4111-1111-1111-1111 ConcurrentHashMapTest2 Donaudampfschifffahrt ----------------------------
com/wiki/Markov_chain BufferedOutputStream""".split()


@pytest.fixture(scope="module")
def detector(spark):
    return secret_scan.fit_detector(
        generate_training_samples(read_table(spark, sample_dir("sf0.001"), "documents"))
    )


def find_secrets_by_regex(text: str | None) -> list[str]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
    ]
    rules += [("hex", "[0-9a-f]+", 0, 24)]
    spans = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def test_query_matches_reference_regexes_without_python_udfs_or_shuffle(
    spark, tmp_path
):
    rng = Random(0)
    fragments = "token API_KEY ſecret PassWd = = : ' \" AKIA 0123456789ab 0123456789AB abcde 🙂 \n".split(
        " "
    )
    texts = ["".join(rng.choices([*fragments, " "], k=60)) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "token=token = abcdefg", f"🙂 {'0a' * 12} " * 20_000]
    texts += read_parquet_as_dict(sample_dir("sf0.001"), "documents")["text"]
    with_conflicting_columns(make_documents_df(spark, texts), "spans").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    findings_df = queries.secret_findings(spark, str(tmp_path))
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_explain_output(findings_df)
    )
    rows = collect_records(findings_df)
    assert len(rows) == len(texts)
    for row in rows:
        expected = find_secrets_by_regex(texts[row["doc_id"]])
        assert [
            span for span in row["spans"].split(",") if span[:1] not in "r"
        ] == expected
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)


def test_detects_held_out_random_keys_but_not_identifiers(spark, sample, detector):
    rng = Random(1)
    alphanumeric = string.ascii_letters + string.digits
    alphabets = (
        alphanumeric,
        alphanumeric + "+/",
        string.ascii_uppercase + string.digits,
    )
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]

    def count_flagged(df) -> int:
        scanned_df = secret_scan.scan_secrets(df, detector)
        return scanned_df.where("array_contains(secrets.kind, 'random')").count()

    assert count_flagged(make_documents_df(spark, keys)) >= 0.97 * len(keys)
    assert count_flagged(make_documents_df(spark, IDENTIFIERS)) == 0
    assert count_flagged(read_table(spark, sample, "documents")) == 0


def test_fits_markov_chains_from_provided_labels(spark):
    samples = [
        ("xq" * 200, True),
        ("ab" * 200, False),
        (None, True),
        ("ab", None),
        ("", False),
    ]
    fitted_detector = secret_scan.fit_detector(
        spark.createDataFrame(samples, "token string, is_random boolean")
    )
    scanned_df = secret_scan.scan_secrets(
        make_documents_df(spark, [f"{'ab' * 9} {'xq' * 9}"]), fitted_detector
    )
    assert_rows_equal(scanned_df.select("secrets"), [([("random", 19, 37)],)])


def test_redaction_merges_overlapping_secrets_and_preserves_other_data(spark, detector):
    cases = [(text, text) for text in EDGE_CASE_TEXTS * 2]
    cases += [
        (f'🙂 token = "{"0f" * 20}" and {RANDOM_KEY}.', '🙂 token = "*" and *.'),
        (f"secret:{'a1' * 12}.{'b2' * 12}.x AKIA{'B' * 16}", "secret:* *"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [text for text, _ in cases], [None] * len(cases)),
        "secrets",
    )
    redacted_df = secret_scan.redact_secrets(docs_df, detector, "*")
    assert_rows_equal(
        redacted_df, [(None, text, "clash", "clash") for _, text in cases]
    )
    assert (
        secret_scan.scan_secrets(redacted_df, detector)
        .where("size(secrets) > 0")
        .isEmpty()
    )


def test_redaction_preserves_text_between_secrets_in_long_document(spark, detector):
    gaps = [("é🙂\n" * length)[:length] for length in (*range(1, 1100), *[3] * 10_000)]
    docs_df = make_documents_df(spark, [("0a" * 12).join(gaps)])
    assert_rows_equal(
        secret_scan.redact_secrets(docs_df, detector, "*"), [(0, "*".join(gaps))]
    )


def test_invalid_utf8_before_secret_does_not_shift_mask(spark, detector):
    # Deliberately invalid UTF-8: three multi-byte characters are truncated to their first byte.
    corrupt_df = spark.createDataFrame(
        [(b"\xf0 \xf0 \xe2 token=abcdefghij end",)], "raw binary"
    )
    redacted_df = secret_scan.redact_secrets(
        corrupt_df.selectExpr("string(raw) AS text"), detector, "*"
    )
    assert_rows_equal(redacted_df, [("\ufffd \ufffd \ufffd token=* end",)])


def test_untrained_detector_reports_only_regex_matches(spark):
    empty_df = make_documents_df(spark, [])
    untrained_detector = secret_scan.fit_detector(generate_training_samples(empty_df))
    assert_rows_equal(secret_scan.scan_secrets(empty_df, untrained_detector), [])
    scanned_df = secret_scan.scan_secrets(
        make_documents_df(spark, [f"{RANDOM_KEY} token=abcdef"]), untrained_detector
    )
    assert_rows_equal(scanned_df.select("secrets"), [([("assign", 31, 37)],)])


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [f'🙂 token = "{"0f" * 12}" secret=short']
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    findings_df = queries.secret_findings(spark, str(tmp_path)).select(
        "spans", "base_sha256"
    )
    spans = "assign:2:35,hex:11:35"
    assert_rows_equal(
        findings_df, [(spans, hashlib.sha256(spans.encode()).hexdigest())]
    )
