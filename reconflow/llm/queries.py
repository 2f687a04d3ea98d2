"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, toxic) and ``embeddings`` (vec_id,
embedding). Vocabularies are loaded from the directory set by ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from reconflow.llm import (
    embedding_dedup,
    jaccard,
    licenses,
    merge_dropout,
    neighbours,
    packing,
    secret_scan,
    sharding,
    toxicity,
)
from reconflow.llm.frames import select_id_and_text, read_table
from reconflow.llm.secret_samples import generate_training_samples
from reconflow.llm.tokenizing import get_tokenizer_path

WORD_VOCABULARY_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
WINDOW_TOKENS = 4096
NUM_SHARDS = 40


def build_training_windows(documents: DataFrame) -> DataFrame:
    """Pack ``documents`` into 4,096-token windows; return each piece with its ids and checksum."""
    tokenizer_path = get_tokenizer_path(WORD_VOCABULARY_FILE)
    pieces = packing.pack_documents(
        documents, tokenizer_path, END_OF_DOCUMENT_ID, WINDOW_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece within the training windows."""
    return build_training_windows(read_table(spark, folder, "documents")).drop("ids")


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.OrdinalModel:
    """Train an ordinal model with three grades (clean, mild, severe) on the labelled documents."""
    documents, labels = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    return toxicity.fit_toxicity(documents, labels, grade="toxic", intensity_bands=2)


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Predict toxicity and severity for each document."""
    documents = select_id_and_text(read_table(spark, folder, "documents"))
    return toxicity.grade_toxicity(
        documents, train_toxicity_model(spark, folder)
    ).select(
        "doc_id",
        "toxic",
        "toxic_probability",
        "expected_severity",
        "severity",
        "grade_probabilities",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 40 shards, and report their shard after adding a 41st in a new region."""
    content = coalesce(col("text").cast("binary"), lit(b""))
    digests = select_id_and_text(read_table(spark, folder, "documents")).select(
        "doc_id",
        (length(content).cast("long") + 16).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    rebalanced_shard = sharding.compute_placement(
        "doc_id", sharding.build_uniform_tree(NUM_SHARDS + 1)
    )["shard"]
    return sharding.assign_shards(
        digests, "doc_id", sharding.build_uniform_tree(NUM_SHARDS)
    ).select(
        *digests.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        rebalanced_shard.alias("grown_shard"),
        "region",
        "rack",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts, a digest of its pattern matches, and all spans."""
    documents = select_id_and_text(read_table(spark, folder, "documents"))
    detector = secret_scan.fit_detector(generate_training_samples(documents))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_secrets(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    pattern_kinds = ("assign", "access", "hex")
    return secret_scan.scan_secrets(documents, detector, with_names=True).select(
        "doc_id",
        *map(count_secrets, pattern_kinds),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets("random"),
    )


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity 0.9 on 3-word shingles."""
    documents = read_table(spark, folder, "documents")
    return jaccard.jaccard_components(documents, shingle_words=3, threshold=0.9)


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses each document quotes or names, with each match's coverage and spans."""
    scanned = licenses.scan_licenses(
        select_id_and_text(read_table(spark, folder, "documents"))
    )
    license_names = sort_array(array_distinct("license_matches.license"))
    return scanned.select(
        "doc_id",
        array_join(license_names, ",").alias("licenses"),
        array_max("license_matches.coverage").alias("best_coverage"),
        "license_matches",
    )


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document with a BPE-dropout of 0.1 and flag whether it round-trips losslessly."""
    documents = select_id_and_text(read_table(spark, folder, "documents"))
    model_path = get_tokenizer_path(PIECE_MODEL_FILE)
    encoded = merge_dropout.encode_pieces(documents, model_path, dropout=0.1)
    return merge_dropout.decode_pieces(encoded, model_path, into="decoded").select(
        "doc_id",
        array_size("ids").cast("long").alias("n_pieces"),
        col("decoded").eqNullSafe(col("text")).alias("lossless"),
        "ids",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find five approximate nearest neighbours for each embedding whose id is a multiple of 50."""
    embeddings = read_table(spark, folder, "embeddings")
    queries = embeddings.filter(col("vec_id") % 50 == 0)
    return neighbours.find_nearest_neighbours(embeddings, queries, k=5)


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's edge count, component and ``kept`` flag at cosine similarity 0.9."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), 0.9
    )
