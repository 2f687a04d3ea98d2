"""End-to-end corpus pipeline tests. The toxic word and the credential are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from reconflow.llm import queries
from reconflow.llm.frames import read_table, materialize_to_parquet
from reconflow.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_records

CLEAN_DOCS = {n: generate_text(n, 150) for n in range(60)} | dict(
    enumerate(EDGE_CASE_TEXTS, start=60)
)
CLEAN_DOCS |= {
    70: generate_text(70, 30_000),
    71: f"{CLEAN_DOCS[1][:400]} {generate_text(71, 150)}",
    None: "no id",
}
TOXIC_DOCS = {n: f"{generate_text(n, 100)} vexx vexx" for n in range(100, 120)}
DUPLICATE_DOCS = {
    200: CLEAN_DOCS[0],
    201: CLEAN_DOCS[1].upper(),
    202: f"{CLEAN_DOCS[2]} and more",
}
DOCS_WITH_SECRETS = {300: 'Here password = "hunter2hunter2" stands.'}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    ids, texts = zip(
        *(CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | DOCS_WITH_SECRETS).items(),
        (3, CLEAN_DOCS[3]),
    )
    docs_df = make_documents_df(spark, texts, ids).withColumn(
        "n_chars", length("text").cast("long")
    )
    with_conflicting_columns(docs_df, "toxic", "component_id", "ids").write.parquet(
        f"{path}/documents.parquet"
    )
    labels = [(n, int(n in TOXIC_DOCS)) for n in (*range(40), *range(100, 112))]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_produces_expected_rows_and_preserves_clean_documents(spark, folder):
    redacted_docs = CLEAN_DOCS | {300: 'Here password = "[SECRET]" stands.'}
    expected_by_stage = [
        [
            *(CLEAN_DOCS | DUPLICATE_DOCS | DOCS_WITH_SECRETS).items(),
            (3, CLEAN_DOCS[3]),
        ],
        (CLEAN_DOCS | DOCS_WITH_SECRETS).items(),
        redacted_docs.items(),
    ]
    docs_df = original_df = read_table(spark, folder, "documents")
    for (name, stage), expected_docs in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialize_to_parquet(stage(spark, docs_df, folder), name)
        assert docs_df.dtypes == original_df.dtypes
        expected_rows = [
            (id_, text, None if text is None else len(text))
            for id_, text in expected_docs
        ]
        assert_rows_equal(docs_df.select("doc_id", "text", "n_chars"), expected_rows)

    tokens_by_doc = {}
    for piece in sorted(
        collect_records(corpus_pipeline.pack(spark, docs_df, folder)),
        key=lambda p: p["start"],
    ):
        tokens_by_doc.setdefault(piece["doc_id"], []).extend(
            np.frombuffer(piece["ids"], "<u4")
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_VOCABULARY_FILE))
    assert tokens_by_doc == {
        id_: [*tokenizer.encode(text or "").ids, 2]
        for id_, text in redacted_docs.items()
    }


def test_pipeline_handles_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, folder, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
