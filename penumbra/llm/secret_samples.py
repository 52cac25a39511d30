"""Generate labelled tokens to train the secret scanner on unlabelled corpora."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    initcap,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    right,
    sequence,
    size,
    split,
    substring,
    transform,
    upper,
    xxhash64,
)

from penumbra.llm.texts import text_or_empty

# Alphabets of common key encodings: hex, base32, base36, base62 and base64.
KEY_ALPHABETS = [
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "-_",
]
KEY_LENGTH = 40

# Common words in source code identifiers, which the model would not learn from a prose corpus.
CODE_WORDS = """
    abstract access account add application array async backup base block buffer build button cache
    callback change check child class client close column command common component config connection
    context controller copy count create current custom data database default delete directory
    display document download element empty enable error event exception export factory field file
    filter find first format from function get global group handler header helper image import index
    input instance interface item java job json key label layout length library limit link list load
    local lock log manager max message method model module name network new next node number object
    option order output package page parent path pool process project property public query queue
    read remove request resource response result retry review schedule search server service session
    set settings size source start state status string support switch system table task test text
    thread timeout type update user util value version view widget window with worker write
"""


def generate_labelled_tokens(
    docs: DataFrame,
    max_per_source: int = 4000,
    seed: int = 42,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Return ``(token, is_random)`` rows of random keys and identifiers in common naming styles.

    Identifiers are built from ``CODE_WORDS`` and from corpus phrases, so that long words in the
    corpus's languages are not flagged as random. Each of the three sources contributes at most
    ``max_per_source`` rows.
    """
    draws = docs.sparkSession.range(max_per_source).select(
        xxhash64("id", lit(seed)).alias("draw")
    )
    alphabet = split(_choice(lit(KEY_ALPHABETS), lit("alphabet")), "")
    keys = draws.select("draw", explode(array(alphabet)).alias("alphabet")).select(
        array_join(_choices(col("alphabet"), KEY_LENGTH), "").alias("token")
    )

    code_words = split(lit(" ".join(CODE_WORDS.split())), " ")
    code_phrases = draws.select(
        "draw", array_join(_choices(code_words, 4), " ").alias("phrase")
    )
    corpus_phrases = (
        _sample_phrases(docs, text_col, seed).orderBy("draw").limit(max_per_source)
    )
    identifiers = code_phrases.union(corpus_phrases).select(
        _generate_identifier(col("phrase")).alias("token")
    )
    return keys.withColumn("is_random", lit(True)).union(
        identifiers.withColumn("is_random", lit(False))
    )


def _sample_phrases(docs: DataFrame, text_col: str, seed: int) -> DataFrame:
    """Sample a few lowercased words from a random offset in each text, keeping only a-z."""
    texts = docs.select(text_or_empty(text_col).alias("text"))
    offset = pmod(xxhash64("text", lit(seed)), length("text") + 1)
    passage = lower(substring("text", offset.cast("int"), 200))
    words = F.slice(
        regexp_extract_all(passage, lit(r"(?<= )\p{L}{3,}(?=[ ,.])"), 0), 1, 5
    )
    phrase = regexp_replace(array_join(words, " "), "[^a-z ]", "")
    phrases = texts.select(explode(array(phrase)).alias("phrase")).filter(
        "phrase != ''"
    )
    return phrases.distinct().select(
        xxhash64("phrase", lit(seed)).alias("draw"), "phrase"
    )


def _generate_identifier(phrase: Column) -> Column:
    def join_words(words: Column, separator: str) -> Column:
        return replace(words, lit(" "), lit(separator))

    number = pmod("draw", lit(10**12)).cast("string")
    styles = array(
        *(join_words(phrase, separator) for separator in ("", "_", "-", "/")),
        *(join_words(upper(phrase), separator) for separator in ("", "_")),
        *(join_words(initcap(phrase), separator) for separator in ("", "-")),
        concat(join_words(initcap(phrase), ""), right(number, lit(2))),
        concat_ws("_", join_words(phrase, "_"), number),
        repeat(_choice(lit(list("xXaA0_-")), lit("placeholder")), 16),
        concat_ws(
            "/", regexp_replace(number, "(...)(?=.)", "$1-"), join_words(phrase, "-")
        ),
    )
    return _choice(styles, lit("style"))


def _choice(options: Column, salt: Column) -> Column:
    return options[pmod(xxhash64("draw", salt), size(options)).cast("int")]


def _choices(options: Column, count: int) -> Column:
    return transform(sequence(lit(1), lit(count)), lambda salt: _choice(options, salt))
