"""Test that joins prune candidate pairs before shuffling, using near-duplicate synthetic names."""

import re
from random import Random
from unittest.mock import patch

from reconflow.functions import weighted
from reconflow.operators import edit_join, set_join, signatures, weighted_join
from reconflow.operators.edit_join import EditTolerance
from reconflow.operators.fuzzy import fuzzy_join
from reconflow.operators.reshape import add_columns
from reconflow.plans import matching
from tests.brute_force import edit_score, weighted_score
from tests.support import assert_rows_equal, to_multiset, get_explain_output

COMMON_SUFFIX = " maternal fetal wellness and imaging center"
SIMILAR_NAMES = sorted(
    {"".join(Random(n).choices("aeoubdkrsv", k=10)) + COMMON_SUFFIX for n in range(120)}
)
MISSPELLED_NAMES = [name.replace("fetal", "fxtal") for name in SIMILAR_NAMES[::6]]
UNKNOWN_NAME = "z" * 10 + COMMON_SUFFIX


def names(spark, column: str, texts: list[str]):
    return spark.createDataFrame([(text,) for text in texts], f"{column} string")


def spy_on_with_texts(module):
    return patch.object(module, "with_texts", wraps=signatures.with_texts)


def count_shuffled_pairs(spy) -> int:
    pair_dfs = (
        call.args[0].select("probe_id", "target_id") for call in spy.call_args_list
    )
    return sum(len(to_multiset(df)) for df in pair_dfs)


def test_edit_distance_join_prunes_pairs_below_threshold_before_shuffle(spark):
    join_inputs = names(spark, "probe", MISSPELLED_NAMES), names(
        spark, "target", SIMILAR_NAMES
    )
    with spy_on_with_texts(edit_join) as spy:
        edit_join.edit_distance_join(*join_inputs, EditTolerance.of_score(85))
    assert count_shuffled_pairs(spy) == sum(
        edit_score(a, b) >= 85 for a in MISSPELLED_NAMES for b in SIMILAR_NAMES
    )


def test_weighted_join_prunes_candidates_to_best_key(spark):
    join_inputs = names(spark, "a", MISSPELLED_NAMES), names(spark, "b", SIMILAR_NAMES)
    with spy_on_with_texts(weighted_join) as spy:
        fuzzy_join(*join_inputs, "a", "b", scorer="weighted")
    assert count_shuffled_pairs(spy) == len(MISSPELLED_NAMES)


def test_weighted_score_aligns_only_differing_substring():
    with patch.object(weighted, "_common_length", wraps=weighted._common_length) as spy:
        assert weighted._score_pair(
            MISSPELLED_NAMES[0], SIMILAR_NAMES[0]
        ) == weighted_score(MISSPELLED_NAMES[0], SIMILAR_NAMES[0])
    spy.assert_called_once_with("x", "e", 1)


def test_fuzzy_join_shuffles_only_best_matches(spark):
    with spy_on_with_texts(edit_join) as spy:
        fuzzy_join(
            names(spark, "a", MISSPELLED_NAMES),
            names(spark, "b", SIMILAR_NAMES),
            "a",
            "b",
            85,
        )
    assert count_shuffled_pairs(spy) == len(MISSPELLED_NAMES)


def test_fuzzy_join_shuffles_only_smallest_key_when_scores_tie(spark):
    targets = [*SIMILAR_NAMES[:70], SIMILAR_NAMES[70].upper(), *SIMILAR_NAMES[71:]]
    with spy_on_with_texts(edit_join) as spy:
        joined_df = fuzzy_join(
            names(spark, "a", [UNKNOWN_NAME]), names(spark, "b", targets), "a", "b", 80
        )
    assert_rows_equal(
        joined_df,
        [(UNKNOWN_NAME, targets[70], edit_score(UNKNOWN_NAME, SIMILAR_NAMES[70]))],
    )
    assert count_shuffled_pairs(spy) == 1
    assert re.search(
        r"HashAggregate.*partial_min\(", get_explain_output(spy.call_args.args[0])
    )


def test_fuzzy_join_shuffles_each_side_by_signature_once(spark):
    with spy_on_with_texts(edit_join) as spy:
        fuzzy_join(
            names(spark, "a", MISSPELLED_NAMES),
            names(spark, "b", SIMILAR_NAMES),
            "a",
            "b",
        )
    plan = get_explain_output(spy.call_args.args[0])
    assert (
        "row_number" in plan
        and len(re.findall(r"hashpartitioning\(signature", plan)) == 2
    )


def test_find_similar_accounts_avoids_all_pairs_comparison(spark):
    accounts_df = names(spark, "account_name", SIMILAR_NAMES).selectExpr(
        "*", "account_name AS account_id"
    )
    with spy_on_with_texts(set_join) as spy:
        matching.find_similar_accounts(
            names(spark, "probe", SIMILAR_NAMES), accounts_df, 3, 62
        )
    assert count_shuffled_pairs(spy) < len(SIMILAR_NAMES) ** 2 / 2


def test_self_join_shuffles_only_cross_group_pairs(spark):
    names_df = names(spark, "name", SIMILAR_NAMES[::2]).selectExpr(
        "name", "left(name, 1) AS family"
    )
    with spy_on_with_texts(edit_join) as spy:
        edit_join.edit_distance_self_join(
            names_df, "name", EditTolerance.of_score(88), group="family"
        )
    expected_count = sum(
        a[0] != b[0] and edit_score(a, b) >= 88
        for a in SIMILAR_NAMES[::2]
        for b in SIMILAR_NAMES[::2]
    )
    assert count_shuffled_pairs(spy) == expected_count > 0


def test_match_variants_shuffles_one_pair_per_unknown_account(spark):
    probes = [letter * 5 + COMMON_SUFFIX for letter in "xyz"]
    targets = [name[5:] for name in SIMILAR_NAMES]
    submissions_df, accounts_df = (
        add_columns(names(spark, "account_name", texts), product_short_name="standard")
        for texts in (probes, targets)
    )
    variants_df = add_columns(
        accounts_df, update_ts=1, variant_id=1, product_id=1, account_id="A", price=1
    )
    with spy_on_with_texts(edit_join) as spy:
        matched_df = matching.match_variants(submissions_df, variants_df)
    expected = [(name, f"{min(targets)}|standard", 91) for name in probes]
    assert_rows_equal(
        matched_df.select("account_name", "matched_key", "score"), expected
    )
    assert count_shuffled_pairs(spy) == len(probes)


def test_fuzzy_join_bounds_shuffled_pairs_for_long_similar_names(spark):
    probes = [letter * 10 + COMMON_SUFFIX * 4 for letter in "xyz"]
    targets = [name + COMMON_SUFFIX * 3 for name in SIMILAR_NAMES]
    with spy_on_with_texts(edit_join) as spy:
        joined_df = fuzzy_join(
            names(spark, "a", probes), names(spark, "b", targets), "a", "b"
        )
    assert_rows_equal(
        joined_df, [(name, targets[0], edit_score(name, targets[0])) for name in probes]
    )
    assert count_shuffled_pairs(spy) <= 16 * len(probes)
