import duckdb
import numpy as np
import pyarrow as pa
import pytest

from reconflow.llm import plain_sql, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_embeddings_df,
    read_parquet_as_dict,
)
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def folder(spark, sample, tmp_path_factory) -> str:
    """Write the sample data plus edge cases and near-duplicate vectors to a temp directory."""
    path = tmp_path_factory.mktemp("tables")
    texts = read_parquet_as_dict(sample, "documents")["text"] + 2 * EDGE_CASE_TEXTS
    vectors = np.array(read_parquet_as_dict(sample, "embeddings")["embedding"])
    edge_cases = [None, [0.0] * 64, [np.nan] * 64]
    vectors = [
        *vectors,
        *(vectors[:200] + 0.48 * vectors[1:201]),
        *vectors[:9],
        *edge_cases,
        *edge_cases,
    ]
    make_documents_df(spark, texts).write.parquet(f"{path}/documents.parquet")
    make_embeddings_df(spark, vectors).write.parquet(f"{path}/embeddings.parquet")
    return str(path)


@pytest.mark.parametrize(
    "query, table, statement",
    [
        (queries.shingle_components, "documents", plain_sql.SHINGLE_COMPONENTS_SQL),
        (
            queries.embedding_components,
            "embeddings",
            plain_sql.EMBEDDING_COMPONENTS_SQL,
        ),
    ],
    ids=["shingles", "embeddings"],
)
def test_query_matches_reference_sql(spark, folder, query, table, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/{table}.parquet/*.parquet").create_view(
            table
        )
        expected = pa.table(connection.sql(statement))
    actual_df = query(spark, folder)
    assert actual_df.columns == expected.column_names
    assert len(expected["component_id"].unique()) < expected.num_rows - 50
    assert_rows_equal(actual_df, [tuple(row.values()) for row in expected.to_pylist()])
