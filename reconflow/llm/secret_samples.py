"""Generate synthetic labelled tokens for training the secret detector on an unlabelled corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    explode,
    get,
    initcap,
    inline,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    repeat,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    translate,
    unhex,
    upper,
    xxhash64,
)

from reconflow.llm.frames import bounded_sample, select_id_and_text

# Words that are common in source code, paths and configuration, regardless of the corpus language.
CODE_WORDS = """
abstract access account adapter address amazon application archive array async authentication backup
base binary block buffer build builder byte cache callback channel check class client cloud cluster
column command component config connection content context controller count create current customer
data database default delete deployment description development directory display docs document
download element engine environment error event exception export factory field file filter format
function get github global group handler header helper home http image import index information
input instance interface internal item java json key keyboard layout length library list listener
load local logger manager mapping max message method microsoft min model module name network node
number object option output package page parser path policy process product production project
property provider public python query queue reader record release repository request resource
response result row schema script search security server service session set settings size source
src state static storage stream string system table task template test text thread time timeout
type update url user util validation value version view web window with worker wrapper writer xml
zone
""".split()
# Characters that are repeated in separator lines and placeholders.
_FILLER_CHARS = "-_+/xX0"


def generate_training_samples(
    documents: DataFrame, max_documents: int = 1000, tokens_per_style: int = 3
) -> DataFrame:
    """Generate tokens with an ``is_random`` label from at most ``max_documents`` documents.

    Each document yields ``tokens_per_style`` tokens per style. Negative samples are its own words,
    identifiers and paths built from those words and ``CODE_WORDS``, numbers and separator lines.
    Positive (random) samples are a digest of the document, encoded in the alphabets used by secret
    keys. Documents with no words yield no samples.
    """
    sample = bounded_sample(select_id_and_text(documents), col("doc_id"), max_documents)
    words = regexp_extract_all(
        "text", lit(r"(?<![\w+/])[A-Za-z][a-z]{2,}(?![\w+/])"), 0
    )
    seeded_words = (
        sample.select(
            array_distinct(words).alias("words"), xxhash64("text").alias("seed")
        )
        .withColumn("draw", explode(sequence(lit(1), lit(tokens_per_style))))
        .filter(size("words") > 0)
        .select("words", xxhash64("seed", "draw").alias("seed"))
    )
    tokens_by_label = {
        False: _generate_ordinary_tokens(col("words"), col("seed")),
        True: _generate_random_tokens(col("seed")),
    }
    labelled_tokens = [
        struct(token.alias("token"), lit(is_random).alias("is_random"))
        for is_random, tokens in tokens_by_label.items()
        for token in tokens
    ]
    return seeded_words.select(inline(array(*labelled_tokens)))


def _generate_ordinary_tokens(words: Column, seed: Column) -> list[Column]:
    code_words = split(lit(" ".join(CODE_WORDS)), " ")

    def sample_int(salt: int, upper_bound: Column | int) -> Column:
        return pmod(xxhash64(seed, lit(salt)), lit(upper_bound))

    def sample_words(style: int) -> list[Column]:
        sources = enumerate((code_words, words, code_words), start=3 * style)
        return [
            lower(get(vocab, sample_int(salt, size(vocab)).cast("int")))
            for salt, vocab in sources
        ]

    camel_case_words = sample_words(1)
    filler_pos = sample_int(2, len(_FILLER_CHARS)).cast("int") + 1
    return [
        *(
            get(words, sample_int(-salt, size(words)).cast("int"))
            for salt in range(1, 5)
        ),
        concat(camel_case_words[0], *map(initcap, camel_case_words[1:])),
        concat(*map(initcap, sample_words(2)), sample_int(0, 100).cast("string")),
        concat_ws("_", *sample_words(3)),
        upper(concat_ws("_", *sample_words(4))),
        concat_ws("-", *sample_words(5), sample_int(1, 3000).cast("string")),
        concat_ws("/", lit(""), *sample_words(6)),
        concat_ws("-", *(sample_int(salt, 10**5).cast("string") for salt in range(3))),
        concat(
            lit("+-"),
            repeat(substring(lit(_FILLER_CHARS), filler_pos, 1), 8),
            lit("-+"),
        ),
    ]


def _generate_random_tokens(seed: Column) -> list[Column]:
    digest = sha2(seed.cast("string"), 512)
    base64 = F.base64(unhex(digest.substr(1, 72)))
    alphanumeric = translate(F.base64(unhex(digest.substr(73, 48))), "+/", "")
    return [
        base64.substr(1, 24),
        translate(base64.substr(25, 24), "+/", "-_"),
        alphanumeric,
        upper(alphanumeric.substr(1, 12)),
        lower(alphanumeric.substr(13, 12)),
        digest.substr(121, 8),
    ]
