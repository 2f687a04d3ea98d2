"""Parse, deduplicate and validate raw form service polls to produce clean submissions.

``polls`` has one row per submission per poll. The latest record for each id takes precedence.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    get,
    inline,
    is_variant_null,
    isnull,
    lit,
    lower,
    map_entries,
    map_values,
    size,
    sort_array,
    transform,
    try_variant_get,
    when,
)

from reconflow.functions import json_text
from reconflow.functions.columns import ColumnOrName, is_true, bind_once
from reconflow.functions.text import normalize_email, normalize_key
from reconflow.functions.times import read_time
from reconflow.operators.ranking import page, top_n_per_group
from reconflow.operators.reshape import (
    is_allowed,
    with_pushdown_barrier,
    conform,
    pivot_entries,
)
from reconflow.operators.timeline import sessionize
from reconflow.session import materialize, get_num_compute_partitions
from reconflow.settings import DEFAULTS, Settings

# Maps each output column to its source question names on the order forms.
ANSWER_COLUMNS = {
    "name": ["patientsName"],
    "email": ["patientsEmail"],
    "dob": ["patientsDob"],
    "lmp": ["patientsLmp"],
    "account_name": ["imagingCenters"],
    "kit_code": ["kitCode25", "kitCode43"],
    "tier": ["panelTest"],
}
QUESTIONS = [
    question for questions in ANSWER_COLUMNS.values() for question in questions
]
FREE_TEXT_KEYS = ("first_name", "last_name", "account_name", "kit_code")
TEST_NAME = "TEST"
FORM_CHANNEL = "form"

ORDER_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "dob",
    "lmp",
    "account_name",
    "kit_code",
    "product_short_name",
)
CLEAN_COLUMNS = ("submission_id", "submitted_at", *ORDER_COLUMNS)
# Exclusion reasons that indicate invalid input rather than intentional filtering.
REJECTION_REASONS = ("no_email", "bad_time")


def request_key() -> Column:
    """Build the key that identifies a submission's order request."""
    return concat(lit(f"{FORM_CHANNEL}:"), "submission_id").alias("request_key")


def join_by_request(
    submissions: DataFrame, request_data: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join submissions to a table keyed by ``request_key``."""
    keyed = submissions.select("*", request_key())
    return keyed.join(request_data, "request_key", how).drop("request_key")


def parse_person_name(answer: ColumnOrName) -> Column:
    return json_text.parse_object(answer, "first string, last string")


def parse_date_answer(answer: ColumnOrName) -> Column:
    return json_text.parse_object(answer, "datetime string").datetime


def ordered_product(
    form_id_col: str, tier_col: str, settings: Settings = DEFAULTS
) -> Column:
    """Map a form id and tier answer to a product, or null for non-order forms."""
    cases = []
    for form in settings.forms:
        matches_form = col(form_id_col) == form.form_id
        if form.upgrade:
            is_upgrade = lower(tier_col).contains(form.upgrade_word.lower())
            cases.append(when(matches_form & is_upgrade, form.upgrade))
        cases.append(when(matches_form, form.product))
    return coalesce(*cases)


def is_live(settings: Settings = DEFAULTS) -> Column:
    """Return true for order form rows whose status is eligible for ordering."""
    return is_allowed("form_id", settings.form_ids) & is_allowed(
        "status", settings.live_statuses
    )


def is_test() -> Column:
    """Return true if any normalised name equals ``TEST_NAME``. Null names do not match."""
    names = map(col, ("first_name", "last_name", "account_name"))
    return is_true(lit(TEST_NAME).isin(*names))


def deduplicate_polls(polls: DataFrame, key: str = "id") -> DataFrame:
    return top_n_per_group(polls, [key], [desc("fetched_at")])


def get_page(
    polls: DataFrame,
    where: Column | str | None = None,
    order_by: Sequence[ColumnOrName] | None = None,
    offset: int | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return one page of deduplicated submissions with their ``position``; see :func:`page`.

    Filter and sort on ``submitted_at`` or any poll column except ``answers``, which accounts for
    most of the table's size and is joined back only for the page. Ties break by ascending id.
    """
    metadata = polls.drop("answers").withColumn("submitted_at", read_time("created_at"))
    page_rows = page(
        deduplicate_polls(metadata), where, [*(order_by or ()), "id"], offset, limit
    )
    join_keys = ["id", "fetched_at"]
    return (
        polls.select(*join_keys, "answers")
        .join(page_rows, join_keys)
        .dropDuplicates(["id"])
    )


def pivot_answers(polls: DataFrame) -> DataFrame:
    """Add a column for each of ``QUESTIONS``, matching by name because question ids change."""
    entries = map_values(
        json_text.parse_object_map("answers", "name string, answer string")
    )
    return pivot_entries(polls, entries, QUESTIONS)


def conform_answers(polls: DataFrame) -> DataFrame:
    """Map each poll row's raw answers to the columns in ``ANSWER_COLUMNS``."""
    passthrough = {name: name for name in polls.columns if name != "id"}
    return conform(
        pivot_answers(polls), {"submission_id": "id", **passthrough, **ANSWER_COLUMNS}
    )


def parse_answers(polls: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add unnormalised ``ORDER_COLUMNS`` to each poll row. Only live rows are parsed."""
    return _parse_raw_answers(_extract_raw_answers(polls, settings), settings)


def parse_latest_answers(polls: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse the latest record for each submission, as in :func:`parse_answers`.

    Only the required answers are shuffled, and nested values are parsed after deduplication.
    """
    return _parse_raw_answers(
        deduplicate_polls(_extract_raw_answers(polls, settings), "submission_id"),
        settings,
    )


def _extract_raw_answers(polls: DataFrame, settings: Settings) -> DataFrame:
    return conform_answers(
        polls.withColumn("answers", when(is_live(settings), col("answers")))
    )


def _parse_raw_answers(raw: DataFrame, settings: Settings) -> DataFrame:
    parsed = raw.withColumns(
        {
            "name": parse_person_name("name"),
            "dob": parse_date_answer("dob"),
            "lmp": parse_date_answer("lmp"),
            "product_short_name": ordered_product("form_id", "tier", settings),
        }
    )
    names = {"first_name": col("name.first"), "last_name": col("name.last")}
    return parsed.withColumns(names).drop("name", "tier")


def flatten(polls: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one wide row per live order form submission, without normalising text."""
    live = parse_latest_answers(polls, settings).filter(is_live(settings))
    return live.select("submission_id", "form_id", "created_at", *ORDER_COLUMNS)


def normalize(parsed: DataFrame) -> DataFrame:
    """Trim and case-normalise the match keys, and parse ``created_at`` into ``submitted_at``."""
    keys = {name: normalize_key(name) for name in FREE_TEXT_KEYS}
    return parsed.withColumns(
        {
            **keys,
            "email": normalize_email("email"),
            "submitted_at": read_time("created_at"),
        }
    )


def validate_polls(polls: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Normalise each poll row and set ``exclusion`` to its first failed check, or null."""
    return normalize(parse_answers(polls, settings)).withColumn(
        "exclusion", _exclusion_reason(settings)
    )


def validate_latest_submissions(
    polls: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Normalise and validate the latest record for each submission."""
    return with_pushdown_barrier(
        normalize(parse_latest_answers(polls, settings)),
        exclusion=_exclusion_reason(settings),
    )


def _exclusion_reason(settings: Settings) -> Column:
    return (
        when(~is_allowed("form_id", settings.form_ids), "other_form")
        .when(~is_allowed("status", settings.live_statuses), "inactive")
        .when(is_test(), "test")
        .when(isnull("email"), "no_email")
        .when(isnull("submitted_at"), "bad_time")
    )


def filter_valid(validated: DataFrame) -> DataFrame:
    return validated.filter(isnull("exclusion")).drop("exclusion")


def get_rejected(validated: DataFrame) -> DataFrame:
    """Return the ``submission_id`` and ``reason`` of submissions rejected for invalid input."""
    rejected = validated.filter(is_allowed("exclusion", REJECTION_REASONS))
    return rejected.select("submission_id", col("exclusion").alias("reason"))


def clean(polls: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the submissions that are valid for ordering, regardless of age."""
    return filter_valid(validate_latest_submissions(polls, settings)).select(
        *CLEAN_COLUMNS
    )


def with_question_counts(polls: DataFrame) -> DataFrame:
    """Add total and answered question counts to each poll row."""
    entries = map_values(json_text.parse_object_map("answers", "answer string"))
    return (
        polls.withColumn("_answers", coalesce(entries.answer, array()))
        .withColumn("question_count", size("_answers"))
        .withColumn("answered_count", size(array_compact("_answers")))
        .drop("_answers")
    )


def profile_questions(polls: DataFrame) -> DataFrame:
    """Compute submission counts, answer counts and first/last seen times per form question."""

    def describe_question(entry: Column) -> Column:
        answer = entry.value.answer
        return json_text.record(
            question_id=entry.key,
            question_name=coalesce(entry.value["name"], lit("")),
            answered=answer.isNotNull() & ~is_variant_null(answer),
            is_object=try_variant_get(answer, "$", "map<string,variant>").isNotNull(),
        )

    def deduplicate_questions(sorted_entries: Column) -> Column:
        """Deduplicate questions repeated in the JSON, keeping the most complete (sorted last)."""

        def is_last(entry: Column, index: Column) -> Column:
            next_entry = get(sorted_entries, index + 1)
            same_id = entry.question_id == next_entry.question_id
            return ~is_true(same_id & (entry.question_name == next_entry.question_name))

        return F.filter(sorted_entries, is_last)

    entries = map_entries(
        json_text.parse_object_map("answers", "name string, answer variant")
    )
    questions = bind_once(
        sort_array(transform(entries, describe_question)), deduplicate_questions
    )
    # Answers are highly compressible, so partitions based on file size would be too large to sort.
    repartitioned = polls.repartition(
        get_num_compute_partitions(polls.sparkSession), "id"
    )
    latest = deduplicate_polls(repartitioned).withColumn(
        "seen", read_time("created_at")
    )
    exploded = latest.select("form_id", "seen", inline(questions))
    return exploded.groupBy("form_id", "question_id", "question_name").agg(
        count("*").alias("submissions"),
        count_if("answered").alias("answered"),
        count_if("is_object").alias("object_answers"),
        F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"),
    )


def find_duplicates(
    submissions: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Find submissions within ``gap`` of the previous one for the same patient and product."""
    session_keys = ["email", "first_name", "last_name", "product_short_name"]
    order_by = ["submitted_at", "submission_id"]
    sessions = sessionize(
        materialize(submissions.select(*session_keys, *order_by)),
        session_keys,
        order_by,
        gap,
    )
    original = col("burst_start")
    return sessions.filter(col("submission_id") != original.submission_id).select(
        "submission_id",
        original.submission_id.alias("original_id"),
        "email",
        (col("submitted_at") - original.submitted_at)
        .cast("bigint")
        .alias("seconds_after"),
        "burst_size",
    )
