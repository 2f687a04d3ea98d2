from functools import partial
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql.functions import greatest, least

from reconflow.functions.text import grams
from reconflow.operators import signatures
from reconflow.operators.edit_join import (
    EditTolerance,
    edit_distance_join,
    edit_distance_self_join,
    single_typo_join,
)
from reconflow.operators.fuzzy import find_best_match, fuzzy_join
from reconflow.operators.set_join import jaccard_join
from reconflow.plans import identity, matching
from tests.brute_force import edit_score, normalize_text, levenshtein, weighted_score
from tests.support import assert_rows_equal, to_multiset

LETTERS = "abcdeé🙂 "


@pytest.fixture(autouse=True)
def tiny_shards(monkeypatch):
    """Lower the shard size limits so frequent signatures are sharded even on small inputs."""
    monkeypatch.setattr(signatures, "POSTINGS_PER_SHARD", 7)
    monkeypatch.setattr(signatures, "PROBES_PER_SHARD", 3)


def generate_similar_texts(seed: int, lengths: list[int]) -> list[str]:
    """Randomly edit fixed base strings so that distances fall on both sides of any threshold."""
    base_texts = [
        "".join(Random(length).choices(LETTERS, k=length)) for length in lengths
    ]
    rng, texts = Random(seed), set()
    for text in base_texts * 14:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos] + rng.choice(["", *LETTERS]) + text[pos + rng.randrange(2) :]
            )
        texts.add(text)
    return sorted(texts)


def make_text_df(spark, col_name: str, texts: list[str]):
    return spark.createDataFrame(
        [(text,) for text in [*texts, None]], f"{col_name} string"
    )


@pytest.mark.parametrize(
    "tolerance, accepts",
    [
        (EditTolerance.of_score(90), lambda a, b: a == b or edit_score(a, b) >= 90),
        (EditTolerance.of_score(85), lambda a, b: a == b or edit_score(a, b) >= 85),
        (EditTolerance.of_score(45), lambda a, b: a == b or edit_score(a, b) >= 45),
        (EditTolerance.of_distance(2), lambda a, b: levenshtein(a, b) <= 2),
    ],
)
def test_edit_distance_join_returns_exactly_the_pairs_within_tolerance(
    spark, tolerance, accepts
):
    probes, targets = (
        generate_similar_texts(seed, [0, 2, 5, 9, 10, 19, 29, 48]) for seed in (1, 2)
    )
    actual = edit_distance_join(
        make_text_df(spark, "probe", probes),
        make_text_df(spark, "target", targets),
        tolerance,
    )
    assert_rows_equal(
        actual,
        [
            (a, b, levenshtein(a, b))
            for a, b in product(probes, targets)
            if accepts(a, b)
        ],
    )


def test_edit_distance_self_join_returns_each_pair_once(spark):
    texts = generate_similar_texts(3, [10, 20, 40])
    actual = edit_distance_self_join(
        make_text_df(spark, "name", texts), "name", EditTolerance.of_score(90)
    )
    canonical_pairs = actual.select(
        least("probe", "target"), greatest("probe", "target")
    )
    assert_rows_equal(
        canonical_pairs,
        [pair for pair in combinations(texts, 2) if edit_score(*pair) >= 90],
    )


def test_edit_distance_self_join_excludes_only_same_group_pairs(spark):
    groups = {
        text: Random(text).choice(["a", "b", None])
        for text in generate_similar_texts(3, [10, 20, 40])
    }
    texts_df = spark.createDataFrame(list(groups.items()), "name string, family string")
    actual = edit_distance_self_join(
        texts_df, "name", EditTolerance.of_score(90), group="family"
    )
    eligible_pairs = [
        (a, b)
        for a, b in combinations(groups, 2)
        if not groups[a] or groups[a] != groups[b]
    ]
    canonical_pairs = actual.select(
        least("probe", "target"), greatest("probe", "target")
    )
    assert_rows_equal(
        canonical_pairs, [pair for pair in eligible_pairs if edit_score(*pair) >= 90]
    )


def test_single_typo_join_classifies_every_typo(spark):
    codes = [
        "".join(letters)
        for size in range(1, 5)
        for letters in product("AB🙂", repeat=size)
    ]

    def classify_typo(probe: str, target: str) -> str | None:
        if levenshtein(probe, target) == 1:
            return {-1: "dropped", 0: "changed", 1: "added"}[len(probe) - len(target)]
        transpositions = {
            probe[:i] + probe[i : i + 2][::-1] + probe[i + 2 :]
            for i in range(len(probe))
        }
        return "swapped" if target in transpositions - {probe} else None

    actual = single_typo_join(
        make_text_df(spark, "probe", codes), make_text_df(spark, "target", codes)
    )
    assert_rows_equal(
        actual,
        [
            (a, b, classify_typo(a, b))
            for a, b in product(codes, codes)
            if classify_typo(a, b)
        ],
    )


@pytest.mark.parametrize("percent", [50, 80])
def test_jaccard_join_returns_exactly_the_pairs_meeting_threshold(spark, percent):
    probes, targets = (
        generate_similar_texts(seed, [2, 4, 6, 12, 30, 300]) for seed in (4, 5)
    )
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)}
        for text in probes + targets
    }
    scored_pairs = [
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in product(probes, targets)
        if trigrams[a]
    ]
    input_dfs = make_text_df(spark, "probe", probes), make_text_df(
        spark, "target", targets
    )
    actual = jaccard_join(*input_dfs, partial(grams, width=3), percent)
    assert_rows_equal(
        actual, [pair for pair in scored_pairs if pair[2] >= percent / 100]
    )


def test_fuzzy_join_handles_thresholds_ties_and_duplicate_keys(spark):
    long_prefix = "m" * 250
    probes = ["abcdefghij", "klmnopqrs", "north imaging", "???", f"{long_prefix}b"]
    targets = [
        "abcdefghiy",
        "abcdefghix",
        "klmnopqrx",
        "North-Imaging",
        "NORTH IMAGING",
        "NORTH IMAGING",
    ]
    targets += ["???", f"{long_prefix}a", f"{long_prefix}b"]
    actual = fuzzy_join(
        make_text_df(spark, "typed", probes),
        make_text_df(spark, "key", targets),
        "typed",
        "key",
        how="left",
    )
    assert_rows_equal(
        actual,
        [
            ("abcdefghij", "abcdefghix", 90),
            ("klmnopqrs", None, None),
            *[("north imaging", "NORTH IMAGING", 100)] * 2,
            ("???", None, None),
            (f"{long_prefix}b", f"{long_prefix}a", 100),
            (None, None, None),
        ],
    )


@pytest.mark.parametrize(
    "scorer, score", [("sorted_levenshtein", 92), ("weighted", 91)]
)
def test_fuzzy_join_requires_exact_on_columns_to_match(spark, scorer, score):
    probes = [
        ("Imaging Nrth", "basic"),
        ("Imaging Nrth", "plus"),
        ("North Imaging", None),
    ]
    left = spark.createDataFrame(probes, "typed string, tier string")
    right = spark.createDataFrame(
        [("North Imaging", "basic"), ("North Imaging", None)], "key string, tier string"
    )
    actual = fuzzy_join(left, right, "typed", "key", scorer=scorer, exact_on=["tier"])
    assert_rows_equal(actual, [("Imaging Nrth", "basic", "North Imaging", score)])


def test_fuzzy_join_returns_highest_scoring_key(spark):
    probes, targets = (generate_similar_texts(seed, [12, 25, 50]) for seed in (6, 7))
    best_matches = {
        a: min((-edit_score(normalize_text(a), normalize_text(b)), b) for b in targets)
        for a in probes
    }
    actual = fuzzy_join(
        make_text_df(spark, "a", probes),
        make_text_df(spark, "b", targets),
        "a",
        "b",
        85,
    )
    assert_rows_equal(
        actual,
        [
            (a, b, -neg_score)
            for a, (neg_score, b) in best_matches.items()
            if -neg_score >= 85
        ],
    )


def test_fuzzy_join_ranks_keys_above_and_below_inline_length_limit(spark, monkeypatch):
    monkeypatch.setattr(signatures, "_LONGEST_CARRIED", 20)
    probes = ["a" * 20, "b" * 20, "c" * 20, "d" * 21]
    best_matches = ["a" * 20 + "x", "b" * 19 + "x", "c" * 19 + "a", "d" * 20]
    other_targets = ["a" * 19 + "x", "b" * 20 + "xx", "c" * 20 + "x", "d" * 19]
    actual = fuzzy_join(
        make_text_df(spark, "a", probes),
        make_text_df(spark, "b", other_targets + best_matches),
        "a",
        "b",
    )
    assert_rows_equal(actual, [(a, b, 95) for a, b in zip(probes, best_matches)])


def test_fuzzy_join_finds_best_match_among_many_similar_long_keys(spark, monkeypatch):
    monkeypatch.setattr(signatures, "_LONGEST_CARRIED", 20)
    rng = Random(8)

    def generate_rows(count: int) -> list[tuple[str, int]]:
        prefixes = (
            "".join(rng.choices("abcd", k=rng.randint(2, 8))) for _ in range(count)
        )
        return sorted(
            {(f"{prefix} imaging center", rng.randrange(2)) for prefix in prefixes}
        )

    probes = generate_rows(60)
    targets = generate_rows(200)
    best_matches = {
        (a, tier): min(
            (-edit_score(a, b), b) for b, target_tier in targets if target_tier == tier
        )
        for a, tier in probes
    }
    left = spark.createDataFrame(probes, "a string, tier int")
    right = spark.createDataFrame(targets, "b string, tier int")
    actual = fuzzy_join(left, right, "a", "b", 80, exact_on=["tier"])
    assert_rows_equal(
        actual,
        [
            (*a, b, -neg_score)
            for a, (neg_score, b) in best_matches.items()
            if -neg_score >= 80
        ],
    )


def generate_words(rng: Random, count: int, shortest: int) -> list[str]:
    return [
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(shortest, 9)))
        for _ in range(count)
    ]


def perturb_name(name: str, rng: Random, words: list[str]) -> str:
    """Randomly reorder words, add, drop or misspell a word, or trim both ends of the name."""
    first, *rest = name.split()
    misspelt = first[: len(first) // 2] + "x" + first[len(first) // 2 + 1 :]
    perturbations = (
        [*rest, first],
        [first, rng.choice(words), *rest],
        rest,
        [misspelt, *rest],
        [name[1:-1]],
    )
    return " ".join(rng.choice(perturbations)).strip() or name


@pytest.mark.parametrize("threshold", [60, 86, 90, 96])
def test_weighted_join_matches_brute_force(spark, threshold):
    rng = Random(threshold)
    words = generate_words(rng, 25, shortest=1)
    targets = sorted(
        {" ".join(rng.choices(words, k=rng.randint(1, 5))) for _ in range(30)}
    )
    probes = {perturb_name(name, rng, words) for name in targets * 2}
    probes = sorted(
        probes | {perturb_name(name, rng, words) for name in sorted(probes)}
    )
    best_matches = {a: min((-weighted_score(a, b), b) for b in targets) for a in probes}
    input_dfs = make_text_df(spark, "a", probes), make_text_df(spark, "b", targets)
    actual = fuzzy_join(*input_dfs, "a", "b", threshold, "weighted")
    assert_rows_equal(
        actual,
        [
            (a, b, -neg_score)
            for a, (neg_score, b) in best_matches.items()
            if -neg_score >= threshold
        ],
    )


@pytest.mark.parametrize("keys", [300, 3_000, 30_000])
def test_weighted_join_preserves_recall_as_catalog_grows(spark, monkeypatch, keys):
    monkeypatch.undo()
    rng = Random(keys)
    words = generate_words(rng, 150, shortest=4)
    targets = sorted({" ".join(rng.sample(words, 3)) for _ in range(keys)})
    source_by_probe = {
        perturb_name(name, rng, words): name for name in rng.sample(targets, 290)
    }
    input_dfs = make_text_df(spark, "a", list(source_by_probe)), make_text_df(
        spark, "b", targets
    )
    actual = dict(
        fuzzy_join(*input_dfs, "a", "b", scorer="weighted")
        .select("a", "score")
        .collect()
    )
    min_scores = {
        a: score
        for a, b in source_by_probe.items()
        if (score := weighted_score(a, b)) >= 90
    }
    assert len(min_scores) > 280 and all(
        actual[a] >= score for a, score in min_scores.items()
    )


def test_misspellings_of_frequent_names_are_not_compared_pairwise(spark, monkeypatch):
    monkeypatch.undo()
    rng = Random(0)
    frequent_names = [
        " ".join([*generate_words(rng, 2, shortest=6), "imaging"]) for _ in range(200)
    ]
    name_by_typo = {
        name[:i] + "x" + name[i + 1 :]: name
        for name in frequent_names
        for i in range(len(name))
    }
    name_counts = [
        *((name, 50) for name in frequent_names),
        *((typo, rng.randint(1, 3)) for typo in name_by_typo),
    ]
    names_df = spark.createDataFrame(
        name_counts, "folded_name string, submissions long"
    )
    edges = identity._build_alias_edges(names_df, EditTolerance.of_score(90))
    assert_rows_equal(
        edges, [*zip(frequent_names, frequent_names), *name_by_typo.items()]
    )


def test_find_best_match_breaks_ties_by_key(spark):
    targets_df = make_text_df(spark, "key", ["abcdefghiy", "abcdefghix", "other"])
    assert_rows_equal(
        find_best_match(targets_df, "key", "ABCDEFGHIJ"), [("abcdefghix", 90)]
    )
    assert_rows_equal(
        find_best_match(targets_df, "key", "ABCDEFGHIJ", threshold=91), []
    )


@pytest.mark.parametrize(
    "wrong", [{"how": "full"}, {"scorer": "soundex"}, {"threshold": 0}]
)
def test_fuzzy_join_rejects_invalid_options(spark, wrong):
    with pytest.raises(ValueError):
        fuzzy_join(
            make_text_df(spark, "a", []),
            make_text_df(spark, "b", []),
            "a",
            "b",
            **wrong,
        )


def test_similar_accounts_two_pass_search_matches_single_pass(spark, monkeypatch):
    names_df = make_text_df(spark, "probe", generate_similar_texts(8, [8, 15, 30]))
    accounts = [
        (f"A{i % 20}", name)
        for i, name in enumerate(generate_similar_texts(9, [8, 15, 30]))
    ]
    accounts = spark.createDataFrame(accounts, "account_id string, account_name string")
    two_pass_rows = to_multiset(
        matching.find_similar_accounts(names_df, accounts, 3, 50)
    )
    monkeypatch.setattr(matching, "_NARROW_PERCENT", 50)
    single_pass_rows = to_multiset(
        matching.find_similar_accounts(names_df, accounts, 3, 50)
    )
    assert two_pass_rows == single_pass_rows
    third_best_scores = [
        similarity for _, _, similarity, rank in single_pass_rows if rank == 3
    ]
    assert min(third_best_scores) < 0.6 and max(third_best_scores) > 0.7
