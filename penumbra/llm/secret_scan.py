"""Detect credentials in text using only built-in Spark functions.

Regular expressions match well-known formats. Every other long token is scored by two
character-level Markov models, one for random strings and one for ordinary identifiers, and is
flagged as a secret if it is much more likely under the first. An unflagged token, such as a path
or variable name, may still contain a key, so its long parts are then scored separately.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    concat,
    flatten,
    get,
    greatest,
    ifnull,
    inline,
    length,
    lit,
    log2,
    position,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from penumbra.functions.expressions import double_array
from penumbra.llm.texts import text_or_empty


class Pattern(NamedTuple):
    """A detection rule: leftmost, non-overlapping matches whose ``group`` meets ``min_length``."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Pattern("access", "AKIA[A-Z0-9]{16,}"),
    Pattern("hex", "[0-9a-f]{24,}"),
)
LONG_TOKEN = Pattern("random", "[A-Za-z0-9+/_-]{16,}")
TOKEN_PART = Pattern("random", "[A-Za-z0-9]{16,}")
KINDS = [pattern.kind for pattern in (*PATTERNS, LONG_TOKEN)]

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
# Interpolation weight of the class-level transition probability. This smoothing keeps a character
# pair unseen in training from dominating a token's score.
CLASS_SHARE = 0.2
MIN_LOG_RATIO = 5.0


@dataclass(frozen=True)
class SecretModel:
    """log P(next | previous, random) - log P(next | previous, ordinary), over ``ALPHABET``."""

    log_ratios: list[list[float]]

    def log_ratio(self, token: Column) -> Column:
        """Return a token's log-likelihood ratio (natural log) of random versus ordinary."""
        table = double_array(self.log_ratios)
        return aggregate(
            _transitions(token),
            lit(0.0),
            lambda acc, pair: acc + table[pair.previous][pair.next],
        )


def train_secret_model(
    samples: DataFrame, *, token_col: str = "token", label_col: str = "is_random"
) -> SecretModel:
    """Fit a model from character transition counts in tokens labelled as random or ordinary.

    Null tokens, null labels and characters outside ``ALPHABET`` are ignored. A model with no
    samples treats all character classes as equally likely.
    """
    transitions = samples.select(
        col(label_col).cast("boolean").alias("label"),
        inline(_transitions(col(token_col))),
    )
    transition_counts = transitions.dropna().groupBy(transitions.columns).count()
    counts = {True: Counter(), False: Counter()}
    for label, prev_idx, next_idx, count in transition_counts.collect():
        counts[label][ALPHABET[prev_idx], ALPHABET[next_idx]] = count
    random = _smoothed_probabilities(counts[True])
    ordinary = _smoothed_probabilities(counts[False])
    return SecretModel(
        [
            [round(math.log(random[a, b] / ordinary[a, b]), 3) for b in ALPHABET]
            for a in ALPHABET
        ]
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and ``spans``, a list of ``(kind, start, end)``, without a shuffle.

    Positions are zero-based code point offsets with exclusive ends. Spans are sorted by start, then
    in the order of ``KINDS``. An assignment's span runs from its keyword to the end of its value.
    Spans of different kinds may overlap, but a random token contained in a pattern's span is not
    reported again. A null or empty text has no spans.
    """
    texts = docs.select(id_col, text_or_empty(text_col).alias("_text"))
    pattern_spans = [_find_matches(col("_text"), pattern) for pattern in PATTERNS]
    random_spans = _find_random_spans(
        col("_text"), lambda token: model.log_ratio(token) >= min_log_ratio
    )
    spans = transform(
        _evaluate_once(
            sort_array(concat(*pattern_spans, random_spans)), _drop_covered_tokens
        ),
        lambda span: struct(
            lit(KINDS)[span.rank].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return texts.select(id_col, spans.alias("spans"))


def _find_random_spans(text: Column, is_random: Callable[[Column], Column]) -> Column:
    """Return spans of long tokens classified as random, and of random parts of the rest."""

    def scan_token(token: Column) -> Column:
        random_parts = F.filter(
            _find_matches(token.value, TOKEN_PART, token.start),
            lambda part: (part.value != token.value) & is_random(part.value),
        )
        return when(is_random(token.value), array(token)).otherwise(random_parts)

    return flatten(transform(_find_matches(text, LONG_TOKEN), scan_token))


def _find_matches(text: Column, pattern: Pattern, offset: Column | int = 0) -> Column:
    """Return matches as ``(start, rank, end, value)``, with positions shifted by ``offset``.

    Spark does not report match positions, so they are computed as a cumulative sum of the lengths
    of the matches and the gaps between them.
    """

    def extract(group: int) -> Column:
        return regexp_extract_all(text, lit(pattern.regex), group)

    def make_span(value: Column, relative_end: Column) -> Column:
        rank = lit(KINDS.index(pattern.kind)).alias("rank")
        end = relative_end + offset
        start = (end - length(value)).alias("start")
        return struct(start, rank, end.alias("end"), value.alias("value"))

    def filter_by_length(spans: Column, groups: Column) -> Column:
        return F.filter(spans, lambda _, i: length(groups[i]) >= pattern.min_length)

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern.regex), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(matches, _prefix_scan(lengths, lambda a, b: a + b), make_span)
        groups = extract(pattern.group) if pattern.group else matches
        valid_spans = _evaluate_once(
            groups, lambda bound: filter_by_length(spans, bound)
        )
        return when(size(matches) > 0, valid_spans).otherwise(array())

    return _evaluate_once(extract(0), build_spans)


def _drop_covered_tokens(spans: Column) -> Column:
    def is_token(span: Column) -> Column:
        return span.rank == len(PATTERNS)

    pattern_ends = transform(
        spans, lambda span: when(is_token(span), 0).otherwise(span.end)
    )
    return _evaluate_once(
        _prefix_scan(pattern_ends, greatest),
        lambda max_end: F.filter(
            spans, lambda span, i: ~is_token(span) | (max_end[i] < span.end)
        ),
    )


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima of non-negative numbers in O(n log n) (Hillis-Steele scan)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda x, i: combine(x, ifnull(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        exponents = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(exponents, values, scan_step)

    return _evaluate_once(numbers, scan)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if lambda functions reference it."""
    return transform(array(value), lambda bound: func(bound))[0]


def _transitions(token: Column) -> Column:
    """Return a token's character bigrams as ``(previous, next)`` indices into ``ALPHABET``."""

    def to_bigrams(indices: Column) -> Column:
        pairs = transform(
            indices,
            lambda x, i: struct(get(indices, i - 1).alias("previous"), x.alias("next")),
        )
        return F.filter(pairs, lambda pair: (pair.previous >= 0) & (pair.next >= 0))

    characters = split(token, "")
    return _evaluate_once(
        transform(characters, lambda c: position(c, lit(ALPHABET)) - 1), to_bigrams
    )


def _smoothed_probabilities(counts: Counter) -> dict[tuple[str, str], float]:
    """Return character transition probabilities interpolated with class-level probabilities."""
    class_of = {
        character: members for members in CHARACTER_CLASSES for character in members
    }
    char_totals = Counter()
    class_counts = Counter()
    class_totals = Counter()
    for (prev_char, next_char), count in counts.items():
        char_totals[prev_char] += count
        class_totals[class_of[prev_char]] += count
        class_counts[class_of[prev_char], class_of[next_char]] += count

    def estimate_probability(prev_char: str, next_char: str) -> float:
        src = class_of[prev_char]
        dst = class_of[next_char]
        class_prob = (class_counts[src, dst] + 1) / (
            class_totals[src] + len(CHARACTER_CLASSES)
        )
        class_prob /= len(dst)
        char_prob = (counts[prev_char, next_char] + class_prob) / (
            char_totals[prev_char] + 1
        )
        return (1 - CLASS_SHARE) * char_prob + CLASS_SHARE * class_prob

    return {(a, b): estimate_probability(a, b) for a in ALPHABET for b in ALPHABET}
