"""Tests for toxicity grading. The toxic words are nonsense placeholders."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from reconflow.llm import queries, toxicity
from reconflow.llm.frames import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_records, sample_dir

WORDS_BY_GRADE = [[], ["grump", "sulk"], ["snarf", "zork"], ["vexx", "qwop"]]


def generate_graded_texts(seeds: range) -> tuple[list[str], list[int]]:
    grades = [seed % 7 if seed % 7 < 4 else 0 for seed in seeds]
    texts = [
        " ".join(
            [generate_text(seed, Random(seed).randint(40, 80)), *WORDS_BY_GRADE[grade]]
        )
        for seed, grade in zip(seeds, grades)
    ]
    return texts, grades


@pytest.fixture(scope="module")
def model(spark):
    texts, grades = generate_graded_texts(range(400))
    labels = [*enumerate(grades), (0, 0), (1, None), (None, 3), (2, -1), (999, 3)]
    labels = spark.createDataFrame(labels, "doc_id long, grade int")
    docs_df = with_conflicting_columns(make_documents_df(spark, texts), "grade")
    return toxicity.fit_toxicity(
        docs_df, with_conflicting_columns(labels, "text"), max_examples=300
    )


def test_predicts_held_out_grades_with_ordered_thresholds(spark, model):
    texts, grades = generate_graded_texts(range(1000, 1300))
    rows = collect_records(
        toxicity.grade_toxicity(make_documents_df(spark, texts), model).orderBy(
            "doc_id"
        )
    )
    assert len(model.thresholds) == 3 and list(model.thresholds) == sorted(
        model.thresholds
    )
    assert (
        np.mean([row["severity"] == grade for row, grade in zip(rows, grades)]) > 0.97
    )
    for row, grade in zip(rows, grades):
        probabilities = np.array(row["grade_probabilities"])
        assert probabilities.min() >= 0 and probabilities.sum() == pytest.approx(1)
        assert row["expected_severity"] == pytest.approx(probabilities @ np.arange(4))
        assert row["toxic"] == (row["toxic_probability"] > 0.5) == (grade > 0)


def test_fit_recovers_known_ordinal_model_parameters():
    rng = np.random.default_rng(0)
    values = rng.random((20_000, 2))
    weights = [3.0, 1.0]
    thresholds = [0.5, 2.0, 3.0]
    grades = np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=len(values))
    )
    row_indices, feature_indices = np.indices(values.shape).reshape(2, -1)
    fitted = toxicity._maximise_likelihood(
        row_indices, feature_indices, values.ravel(), grades, 2, penalty=0
    )
    assert [*fitted[0], *fitted[1]] == pytest.approx([*weights, *thresholds], abs=0.12)


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = generate_text(5, 100_000)
    clean_texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, long_text]
    texts = [*clean_texts, long_text + " VEXX, qwop!" * 8]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, [None] * len(texts)), "toxic", "toxicity_score"
    )
    assert_rows_equal(
        toxicity.drop_toxic(docs_df, model),
        [(None, text, *["clash"] * 3) for text in clean_texts],
    )
    counts_df = (
        toxicity.grade_toxicity(docs_df, model).groupBy("toxic", "severity").count()
    )
    assert_rows_equal(counts_df, [(False, 0, len(clean_texts)), (True, 3, 1)])
    assert_rows_equal(toxicity.grade_toxicity(make_documents_df(spark, []), model), [])


@pytest.mark.parametrize("grades", [[], [1, 1, 1], [0, 0, 1]])
def test_predicts_non_toxic_when_training_data_is_insufficient(spark, grades):
    docs_df = make_documents_df(spark, ["vexx", None, "other"])
    labels_df = spark.createDataFrame(list(enumerate(grades)), "doc_id long, grade int")
    model = toxicity.fit_toxicity(docs_df, labels_df, intensity_bands=2)
    assert_rows_equal(
        toxicity.grade_toxicity(docs_df, model).select("toxic"), [(False,)] * 3
    )


def test_recall_and_false_positive_rate_on_held_out_sample(spark):
    docs_df, labels_df = (
        read_table(spark, sample_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 5 == 0
    model = toxicity.fit_toxicity(
        docs_df, labels_df.filter(~is_held_out), "toxic", intensity_bands=2
    )
    held_out_df = docs_df.join(
        labels_df.filter(is_held_out).withColumnRenamed("toxic", "label"), "doc_id"
    )
    flag_rates_df = (
        toxicity.grade_toxicity(held_out_df, model)
        .groupBy("label")
        .agg(avg(expr("int(toxic)")))
    )
    flag_rate_by_label = dict(flag_rates_df.collect())
    assert flag_rate_by_label[1] > 0.9 and flag_rate_by_label[0] < 0.005


def test_query_grades_every_document(spark, sample):
    counts = dict(
        queries.toxicity_grades(spark, sample).groupBy("severity").count().collect()
    )
    assert (
        sorted(counts) == [0, 1, 2] and sum(counts.values()) == 1000 and counts[0] > 800
    )
