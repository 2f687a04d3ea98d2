"""Toxicity severity grading using cumulative-link ordinal regression on sparse text features.

A single weight vector scores each text, and ordered thresholds map the score to a grade:
``P(grade > k) = sigmoid(score - threshold[k])`` (McCullagh, 1980). Grade 0 is clean. Features are
the square roots of the relative term frequencies of words and their stems. Weights are
non-negative, so benign words cannot offset toxic ones. To prevent dilution in long texts, each text
scores at least as high as its most toxic passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
)

from reconflow.functions.columns import ColumnOrName, column
from reconflow.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    from_list_array,
    hash_uint64,
    parent_indices,
    run_starts,
    to_list_array,
)
from reconflow.llm.frames import (
    bounded_sample,
    select_id_and_text,
    materialize_to_parquet,
)
from reconflow.llm.words import (
    WordBatch,
    letters_and_digits,
    split_batches,
    split_words,
    text_slices,
)

STEM_LENGTH = 4
PASSAGE_WORDS = 400
# Smoothing term added to each word count, so that a single word cannot dominate a very short text.
_PRIOR_WORDS = 50
# Minimum G statistic against clean texts for a feature to be selected (p is about 0.005).
_MIN_ASSOCIATION = 8.0
_FIT_ITERATIONS = 300


@dataclass(frozen=True, eq=False)
class OrdinalModel:
    """Sorted feature hashes, their ``weights``, and one ascending threshold per grade above 0."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: tuple[float, ...]

    def score(self, text: ColumnOrName) -> Column:
        """Return the latent score of the full text, or 0 if it is null or has no known features."""
        features, weights = self.features, self.weights

        @arrow_udf("double")
        def toxicity_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = HashIndex(features)
            for texts in batches:
                for text_slice in text_slices(texts):
                    yield pa.array(_score_texts(texts[text_slice], index, weights))

        return toxicity_score(column(text))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    grade: str = "grade",
    intensity_bands: int = 1,
    max_examples: int = 20_000,
    max_features: int = 1_000,
    penalty: float = 0.02,
) -> OrdinalModel:
    """Fit a model to the documents whose ``doc_id`` has a ``grade`` (0, 1, 2, ...) in ``labels``.

    Up to ``max_examples`` labelled documents are sampled by hash. Spark counts their features and
    selects the ``max_features`` most over-represented above grade 0, which bounds the size of the
    sparse training matrix. ``penalty`` is the L1 regularisation strength.

    Binary labels carry no severity information. If ``intensity_bands`` is above 1, flagged examples
    are scored by an initial fit and relabelled into that many quantile bins.

    Labels with a null or negative grade, a null id or no matching document are ignored. Ids are
    deduplicated by keeping the highest grade and the last text in sort order. Unless there are
    examples of both grade 0 and a higher grade, the model classifies every text as clean.
    """
    grades_df = labels.select(
        col("doc_id").cast("long"), col(grade).cast("int").alias("grade")
    )
    grades_by_doc = grades_df.dropna().filter(col("grade") >= 0).groupBy("doc_id")
    grades_df = grades_by_doc.agg(F.max("grade").alias("grade"))
    sampled_df = broadcast(bounded_sample(grades_df, col("doc_id"), max_examples))
    labelled = (
        select_id_and_text(documents)
        .join(sampled_df, "doc_id")
        .groupBy("doc_id", "grade")
    )
    examples_df = materialize_to_parquet(
        labelled.agg(F.max("text").alias("text")), "toxicity-examples"
    )
    n_flagged, n_total = examples_df.agg(count_if(col("grade") > 0), count("*")).first()
    if not 0 < n_flagged < n_total:
        return OrdinalModel(np.zeros(0, np.uint64), np.zeros(0), (float("inf"),))

    features = _select_features(examples_df, n_flagged / n_total, max_features)
    vectors_df = examples_df.mapInArrow(
        lambda batches: _vectorise(batches, HashIndex(features)),
        "doc_id long, grade int, features array<int>, values array<float>",
    )
    table = vectors_df.toArrow().sort_by("doc_id")
    feature_idx, lengths = from_list_array(table["features"])
    values, _ = from_list_array(table["values"])
    entries = parent_indices(lengths), feature_idx.astype(np.intp), values.astype(float)
    target = table["grade"].to_numpy()
    weights, thresholds, scores = _maximise_likelihood(
        *entries, target, len(features), penalty
    )
    if intensity_bands > 1:
        bin_edges = np.quantile(
            scores[target > 0], np.arange(1, intensity_bands) / intensity_bands
        )
        target = (target > 0) * (1 + np.searchsorted(bin_edges, scores))
        weights, thresholds, _ = _maximise_likelihood(
            *entries, target, len(features), penalty
        )
    return OrdinalModel(
        features[weights > 0], weights[weights > 0], tuple(thresholds.tolist())
    )


def grade_toxicity(documents: DataFrame, model: OrdinalModel) -> DataFrame:
    """Add toxicity predictions for ``text``, replacing existing columns with the same names.

    ``grade_probabilities`` is the distribution over grades, ``expected_severity`` its mean and
    ``severity`` its median. A text is ``toxic`` if ``toxic_probability``, ``P(grade > 0)``, exceeds
    0.5. Null text is treated as empty. All rows are preserved, including duplicates.
    """
    score = col("toxicity_score")
    tail_probs = [1 / (1 + exp(threshold - score)) for threshold in model.thresholds]
    exceeds_threshold = [
        (score > threshold).cast("int") for threshold in model.thresholds
    ]
    grade_probs = [
        high - low
        for high, low in zip([lit(1.0), *tail_probs], [*tail_probs, lit(0.0)])
    ]
    return documents.withColumn("toxicity_score", model.score("text")).withColumns(
        {
            "grade_probabilities": array(*grade_probs),
            "expected_severity": sum(tail_probs),
            "severity": sum(exceeds_threshold),
            "toxic_probability": tail_probs[0],
            "toxic": score > model.thresholds[0],
        }
    )


def drop_toxic(documents: DataFrame, model: OrdinalModel) -> DataFrame:
    """Filter out rows that ``grade_toxicity`` would flag as toxic, leaving columns unchanged."""
    return documents.filter(model.score("text") <= model.thresholds[0])


def _extract_features(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and hashes for all words and for the stems of longer words."""
    long_word_idx = np.flatnonzero(words.length > STEM_LENGTH)
    stem_hashes = hash_uint64(words.hashes(STEM_LENGTH)[long_word_idx])
    return np.append(np.arange(len(words.row)), long_word_idx), np.append(
        words.hashes(), stem_hashes
    )


def _lookup_features(
    words: WordBatch, index: HashIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and feature index of each occurrence of a feature in ``index``."""
    word_idx, hashes = _extract_features(words)
    match_idx, feature_idx = index.find(hashes)
    return word_idx[match_idx], feature_idx


def _build_sparse_matrix(
    row_idx: np.ndarray, feature_idx: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate feature occurrences into a sparse matrix in COO format (row, feature, value)."""
    entries, counts = np.unique(row_idx << 32 | feature_idx, return_counts=True)
    row_idx, feature_idx = np.divmod(entries, 1 << 32)
    return row_idx, feature_idx, np.sqrt(counts / (word_counts[row_idx] + _PRIOR_WORDS))


def _score_texts(texts: pa.Array, index: HashIndex, weights: np.ndarray) -> np.ndarray:
    """Return the maximum of each text's overall score and its equal-length passages' scores."""
    words = split_words(texts, letters_and_digits)
    word_idx, feature_idx = _lookup_features(words, index)

    def score_segments(segment_idx: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        row_idx, col_idx, values = _build_sparse_matrix(
            segment_idx, feature_idx, word_counts
        )
        return np.bincount(row_idx, weights[col_idx] * values, len(word_counts)).astype(
            float
        )

    text_idx = words.row[word_idx]
    n_passages = words.per_text // PASSAGE_WORDS + 1
    word_pos = word_idx - lengths_to_offsets(words.per_text)[text_idx]
    passage_offsets = lengths_to_offsets(n_passages)[:-1]
    passage_idx = (
        passage_offsets[text_idx]
        + word_pos * n_passages[text_idx] // words.per_text[text_idx]
    )
    passage_scores = score_segments(
        passage_idx, np.repeat(words.per_text / n_passages, n_passages)
    )
    return np.maximum(
        score_segments(text_idx, words.per_text),
        np.maximum.reduceat(passage_scores, passage_offsets),
    )


def _vectorise(
    batches: Iterator[pa.RecordBatch], index: HashIndex
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = split_words(batch["text"], letters_and_digits)
        word_idx, feature_idx = _lookup_features(words, index)
        row_idx, feature_idx, values = _build_sparse_matrix(
            words.row[word_idx], feature_idx, words.per_text
        )
        lengths = np.bincount(row_idx, minlength=batch.num_rows)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "grade": batch["grade"],
                "features": to_list_array(feature_idx.astype(np.int32), lengths),
                "values": to_list_array(values.astype(np.float32), lengths),
            }
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency in flagged and clean texts, per batch."""
    for batch in split_batches(batches, 1 << 21):
        words = split_words(batch["text"], letters_and_digits)
        word_idx, hashes = _extract_features(words)
        unique_hashes, feature_idx = np.unique(hashes, return_inverse=True)
        entries = np.sort(words.row[word_idx] << 32 | feature_idx)
        row_idx, feature_idx = np.divmod(entries[run_starts(entries)], 1 << 32)
        is_flagged = batch["grade"].to_numpy()[row_idx] > 0
        yield pa.record_batch(
            {
                "feature": unique_hashes.view(np.int64),
                "flagged": np.bincount(
                    feature_idx[is_flagged], minlength=len(unique_hashes)
                ),
                "clean": np.bincount(
                    feature_idx[~is_flagged], minlength=len(unique_hashes)
                ),
            }
        )


def _select_features(
    examples_df: DataFrame, base_rate: float, max_features: int
) -> np.ndarray:
    """Return the sorted hashes of the features most associated with flagged texts by G-test."""
    counts_df = examples_df.mapInArrow(
        _count_features, "feature long, flagged long, clean long"
    )
    totals_df = counts_df.groupBy("feature").agg(
        *(F.sum(n).alias(n) for n in ("flagged", "clean"))
    )
    flagged, clean = col("flagged"), col("clean")
    flagged_rate = flagged / (flagged + clean)
    g_statistic = 2 * (
        flagged * log(flagged_rate / base_rate)
        + coalesce(clean * log((1 - flagged_rate) / (1 - base_rate)), lit(0.0))
    )
    candidates_df = totals_df.filter(
        (flagged_rate > base_rate) & (g_statistic >= _MIN_ASSOCIATION)
    )
    top_df = (
        candidates_df.orderBy(g_statistic.desc(), "feature")
        .limit(max_features)
        .select("feature")
    )
    return np.sort(
        np.array([row.feature for row in top_df.collect()], np.int64).view(np.uint64)
    )


def _maximise_likelihood(
    row_idx: np.ndarray,
    feature_idx: np.ndarray,
    values: np.ndarray,
    grades: np.ndarray,
    n_features: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximise the penalised likelihood and return the weights, thresholds and example scores.

    The parameters are the weights, the first threshold and the gaps between thresholds, so simple
    lower bounds keep the thresholds ordered. Each parameter has its own step size, which grows
    while its gradient keeps the same sign (Rprop). This suits features of very different frequency.
    """
    n_thresholds = int(grades.max())
    lower_bounds = np.concatenate(
        [np.zeros(n_features), [-np.inf], np.full(n_thresholds - 1, 1e-3)]
    )
    parameters = np.concatenate([np.zeros(n_features), np.ones(n_thresholds)])
    steps = np.full(len(parameters), 0.1)
    last_direction = np.zeros(len(parameters))
    for _ in range(_FIT_ITERATIONS):
        weights = parameters[:n_features]
        thresholds = np.cumsum(parameters[n_features:])
        scores = np.bincount(row_idx, weights[feature_idx] * values, len(grades))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower, upper = edges[grades], edges[grades + 1]
        # An example's likelihood is the product of sigmoid(upper - score), sigmoid(score - lower)
        # and 1 - exp(lower - upper).
        upper_term = _sigmoid(scores - upper)
        lower_term = _sigmoid(lower - scores)
        width_term = np.exp(lower - upper) / -np.expm1(lower - upper)
        weight_grad = (
            np.bincount(
                feature_idx, (upper_term - lower_term)[row_idx] * values, n_features
            )
            + penalty
        )
        edge_grad = np.bincount(grades, lower_term + width_term, len(edges))
        edge_grad -= np.bincount(grades + 1, upper_term + width_term, len(edges))
        gap_grad = np.cumsum(edge_grad[-2:0:-1])[::-1]
        direction = -np.sign(np.concatenate([weight_grad, gap_grad]))
        direction[(parameters <= lower_bounds) & (direction < 0)] = 0
        agreement = direction * last_direction
        steps = np.clip(
            steps * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 1e-6, 2
        )
        last_direction = np.where(agreement < 0, 0, direction)
        parameters = np.maximum(parameters + steps * last_direction, lower_bounds)
    return weights, thresholds, scores


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
