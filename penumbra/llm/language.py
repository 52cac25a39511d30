"""Language identification by sparse multinomial logistic regression on character n-grams.

Each text is represented as a TF-IDF vector of hashed n-grams. The weights are trained with
Follow-the-Regularised-Leader (FTRL-Proximal; McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013), whose elastic-net penalty keeps them sparse. Probabilities are calibrated by
temperature scaling on a holdout set (Guo et al., "On Calibration of Modern Neural Networks", 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    pmod,
    struct,
    substring_index,
    when,
    xxhash64,
)

from penumbra.functions.expressions import uniform
from penumbra.llm.tables import Materializer, work_tables
from penumbra.llm.texts import batch_slices, code_points, make_text_udf, text_or_empty
from penumbra.runtime.frames import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS
# Sentinel for an n-gram that would run past the end of its text. Sorts after all valid n-grams.
NO_NGRAM = 2**32 - 1
BATCH_BYTES = 2**17
# Augment training data with excerpts of these word counts so the model also handles short texts.
EXCERPT_WORDS = (2, 5)
TEMPERATURES = np.geomspace(0.01, 10, 121)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the language classifier.

    Attributes:
        max_texts: Maximum number of labelled texts for training and calibration, sampled evenly
            across languages. Document frequencies are always computed over all labelled texts.
        calibration_share: Fraction of the sample held out for temperature calibration.
        shards: Number of learners trained in parallel. Their states are averaged after each epoch.
        alpha, beta: A weight's learning rate is ``alpha / (beta + sqrt(sum of gradient^2))``.
        l1, l2: Elastic-net regularisation strengths.
    """

    max_texts: int = 8000
    calibration_share: float = 0.2
    shards: int = 8
    epochs: int = 2
    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.002
    l2: float = 0.01
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    Attributes:
        idf: Inverse document frequency of each feature.
        weights: Matrix with one row per feature that has a nonzero weight and one column per
            language. Row 0 is all zeros.
        weight_rows: Maps each feature to its row in ``weights``.
        log_priors: Logit offsets that correct for the per-language sampling rates.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    weight_rows: np.ndarray
    log_priors: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: list[str]) -> np.ndarray:
        """Return the uncalibrated score of each text for each language."""
        offsets, features, values = tf_idf(texts, self.idf)
        terms = self.weights.take(self.weight_rows.take(features), axis=0)
        terms *= values[:, None]
        return np.add.reduceat(terms, offsets, dtype=np.float64)

    def predict(self, texts: list[str]) -> pa.Array:
        """Return each text's top language and its probability, breaking ties by sort order."""
        probs = np.exp(
            _log_softmax(self.logits(texts) / self.temperature + self.log_priors)
        )
        predictions = pa.array(self.languages).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, probs.max(axis=1)], ["lang_pred", "score"]
        )


def train_language_model(
    docs: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    *,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a classifier on rows that have a language label and text containing a letter.

    If no rows qualify, the model has no languages. The result is independent of row order.
    """
    labelled = docs.filter(col(lang_col).isNotNull() & _has_letter(text_col)).select(
        text_or_empty(text_col).alias("text"),
        col(lang_col).cast("string").alias("lang"),
    )
    labelled = labelled.withColumn("draw", uniform(training.seed, "text", "lang"))

    with work_tables(docs.sparkSession) as materialize:
        draws = materialize(labelled.groupBy("lang", "draw").count())
        totals = draws.groupBy("lang").agg(
            F.count("*").alias("texts"), F.sum("count").alias("rows")
        )
        totals = sorted(collect_bounded(totals, "languages", MAX_LANGUAGES))
        if not totals:
            return _build_sparse_model(
                (), np.ones(NUM_FEATURES), np.zeros((NUM_FEATURES, 0)), np.zeros(0)
            )

        languages = tuple(total.lang for total in totals)
        idf = _compute_idf(labelled, sum(total.rows for total in totals))
        counts = {total.lang: total.texts for total in totals}
        sample, rates = _balanced_sample(
            labelled, draws, counts, training.max_texts, materialize
        )
        is_holdout = uniform(training.seed, "draw") < training.calibration_share
        weights = _fit(sample.filter(~is_holdout), idf, len(languages), training)
        model = _build_sparse_model(languages, idf, weights, -np.log(rates))
        return replace(
            model, temperature=_calibrate_temperature(sample.filter(is_holdout), model)
        )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, predicted language (``lang_pred``) and probability (``score``).

    Returns ``und`` with a score of 0 if the text is null or has no letters, or if the model has no
    languages.
    """
    predictions = docs.select(id_col, _prediction(text_col, model).alias("_prediction"))
    return predictions.select(id_col, "_prediction.*")


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Drop rows that have no letters or whose top language scores below ``min_score``.

    The score threshold is skipped if the model has no languages.
    """
    if not model.languages:
        return docs.filter(_has_letter(text_col))
    return docs.filter(
        _has_letter(text_col) & (_classify(text_col, model).score >= min_score)
    )


def count_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse hashed n-gram counts as per-text start offsets, feature indices and counts.

    Texts are lower-cased and padded with a space at both ends, so each has at least one entry.
    """
    keys, lengths = _ngram_features(texts)
    base_keys = np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS
    keys |= np.repeat(base_keys, lengths)
    # Sort in place to avoid the copy np.unique would make. The last run (NO_NGRAM) is dropped.
    keys = keys.ravel()
    keys.sort()
    run_ends = np.flatnonzero(keys[1:] != keys[:-1])
    keys = keys.take(run_ends)
    counts = np.diff(run_ends, prepend=-1)
    return (
        np.searchsorted(keys, base_keys),
        (keys & NUM_FEATURES - 1).astype(np.intp),
        counts,
    )


def tf_idf(
    texts: list[str], idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised ``(1 + log count) * idf`` vectors in :func:`count_ngrams` format."""
    offsets, features, counts = count_ngrams(texts)
    values = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
    norms = np.sqrt(np.add.reduceat(values * values, offsets))
    return (
        offsets,
        features,
        values / np.repeat(norms, np.diff(offsets, append=len(values))),
    )


def _ngram_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of the concatenated padded texts, and each padded text's length.

    Row n - 1 holds the feature index of the n-gram starting at each character, or ``NO_NGRAM``.
    """
    padded = [f" {text.lower()} " for text in texts]
    lengths = np.array([len(text) for text in padded], np.intp)
    chars = code_points("".join(padded))
    hashes = np.zeros((MAX_NGRAM_LENGTH, len(chars)), np.uint32)
    prefix_hashes = np.ones_like(chars)
    for offset in range(MAX_NGRAM_LENGTH):
        last_chars = chars[offset:]
        prefix_hashes = prefix_hashes[: len(last_chars)]
        row = hashes[offset, : len(last_chars)]
        np.right_shift(prefix_hashes, 15, out=row)
        row ^= prefix_hashes
        row ^= last_chars
        row *= np.uint32(0x9E3779B1)
        prefix_hashes = row
    hashes >>= 32 - FEATURE_BITS
    for end_offset in range(1, MAX_NGRAM_LENGTH):
        hashes[end_offset:, (lengths.cumsum() - end_offset)[lengths >= end_offset]] = (
            NO_NGRAM
        )
    return hashes, lengths


def _has_letter(text_col: str) -> Column:
    """Check for a letter, trying a short prefix first because a regex decodes its whole input."""
    full_text = col(text_col).cast("string")
    prefix = substring_index(full_text, " ", 8)
    return coalesce(prefix.rlike(r"\p{L}") | full_text.rlike(r"\p{L}"), lit(False))


def _classify(text_col: str, model: LanguageModel) -> Column:
    return make_text_udf(model.predict, "lang_pred string, score double", BATCH_BYTES)(
        text_col
    )


def _prediction(text_col: str, model: LanguageModel) -> Column:
    unknown = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    return when(_has_letter(text_col), _classify(text_col, model)).otherwise(unknown)


def _compute_idf(labelled: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(
            NUM_FEATURES + 1, np.uint32
        )  # The extra bucket is for NO_NGRAM.
        for batch in batches:
            for batch_slice in batch_slices(batch["text"], BATCH_BYTES):
                features, lengths = _ngram_features(
                    batch["text"][batch_slice].to_pylist()
                )
                np.minimum(features, NUM_FEATURES, out=features)
                for start, stop in pairwise([0, *lengths.cumsum().tolist()]):
                    # Fancy-indexed += counts a feature once per text, even if its index repeats.
                    counts[features[:, start:stop].astype(np.intp).ravel()] += 1
        seen = np.flatnonzero(counts[:NUM_FEATURES])
        yield pa.record_batch({"cell": seen, "texts": counts[seen].astype(np.int64)})

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_frequencies, "cell long, texts long"
    )
    (doc_frequencies,) = _sum_cells(partial_counts, NUM_FEATURES)
    return (1 + np.log((1 + num_docs) / (1 + doc_frequencies))).astype(np.float32)


def _sum_cells(df: DataFrame, size: int) -> np.ndarray:
    """Sum each value column by the ``cell`` index into a dense row of length ``size``."""
    value_cols = df.columns[1:]
    sums = (
        df.groupBy("cell")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .toArrow()
    )
    dense = np.zeros((len(value_cols), size))
    dense[:, sums["cell"].to_numpy()] = [sums[name].to_numpy() for name in value_cols]
    return dense


def _balanced_sample(
    labelled: DataFrame,
    draws: DataFrame,
    counts: dict[str, int],
    limit: int,
    materialize: Materializer,
) -> tuple[DataFrame, np.ndarray]:
    """Return up to ``limit`` distinct texts with a ``label``, and per-language sampling rates.

    Random draws are scaled by their language's text count, so taking the lowest values samples
    all languages equally, up to the number of texts each has available.
    """
    label = (array_position(lit(list(counts)), col("lang")) - 1).cast("int")
    priority = col("draw") * get(
        lit([float(count) for count in counts.values()]), label
    )
    cutoff = float("inf")
    if sum(counts.values()) > limit:
        smallest = (
            draws.select(priority.alias("priority")).orderBy("priority").limit(limit)
        )
        cutoff = smallest.agg(F.max("priority")).first()[0]
    sample = labelled.filter(priority <= cutoff).select(
        label.alias("label"), "draw", "text"
    )
    return materialize(sample.distinct()), np.minimum(
        1, cutoff / np.array(list(counts.values()))
    )


def _fit(
    sample: DataFrame, idf: np.ndarray, num_classes: int, training: TrainingConfig
) -> np.ndarray:
    state = np.zeros((2, NUM_FEATURES, num_classes), np.float32)
    for epoch in range(training.epochs):
        sharded = sample.withColumn("turn", xxhash64("draw", lit(epoch)))
        sharded = sharded.withColumn("shard", pmod("turn", lit(training.shards)))
        train_shard = partial(_train_shard, start=state, idf=idf, training=training)
        deltas = sharded.groupBy("shard").applyInArrow(
            lambda shard: train_shard(shard), "cell long, linear float, squares float"
        )
        mean_delta = _sum_cells(deltas, state[0].size) / training.shards
        state = state + mean_delta.reshape(state.shape).astype(np.float32)
    return _ftrl_weights(*state, training)


def _ftrl_weights(
    linear: np.ndarray, squares: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Compute the weights that minimise the cumulative linearised loss plus regularisation."""
    thresholded = np.sign(linear) * np.maximum(np.abs(linear) - training.l1, 0)
    return -thresholded / (
        (training.beta + np.sqrt(squares)) / training.alpha + training.l2
    )


def _train_shard(
    shard: pa.Table, start: np.ndarray, idf: np.ndarray, training: TrainingConfig
) -> pa.Table:
    """Run one FTRL pass over a shard and return the sparse state delta relative to ``start``."""
    linear, squares = state = start.copy()
    for row in shard.sort_by("turn").to_pylist():
        words = row["text"].split()
        word_offset = row["turn"] // training.shards % len(words)
        excerpts = [
            " ".join(words[word_offset : word_offset + count])
            for count in EXCERPT_WORDS
        ]
        offsets, features, values = tf_idf([row["text"], *excerpts], idf)
        for indices, vector in zip(
            np.split(features, offsets[1:]), np.split(values, offsets[1:])
        ):
            linear_sums, old_squares = state.take(indices, axis=1)
            weights = _ftrl_weights(linear_sums, old_squares, training)
            errors = np.exp(_log_softmax(vector @ weights))
            errors[row["label"]] -= 1
            gradient = np.outer(vector, errors)
            squares[indices] = new_squares = old_squares + gradient * gradient
            linear_sums += (
                gradient
                - (np.sqrt(new_squares) - np.sqrt(old_squares))
                / training.alpha
                * weights
            )
            linear[indices] = linear_sums
    delta = (state - start).reshape(2, -1)
    cells = np.flatnonzero(delta.any(axis=0))
    return pa.table(
        {"cell": cells, "linear": delta[0, cells], "squares": delta[1, cells]}
    )


def _build_sparse_model(
    languages: tuple[str, ...],
    idf: np.ndarray,
    weights: np.ndarray,
    log_priors: np.ndarray,
) -> LanguageModel:
    nonzero = weights.any(axis=1)
    weight_rows = (np.cumsum(nonzero) * nonzero).astype(np.int32)
    return LanguageModel(
        languages,
        idf,
        np.insert(weights[nonzero], 0, 0, axis=0),
        weight_rows,
        log_priors,
    )


def _calibrate_temperature(holdout: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises log loss, or 1 if the holdout set is empty.

    Labels are smoothed with one pseudo-count to avoid overconfidence when there are no errors.
    """
    logits_udf = make_text_udf(
        lambda texts: pa.array(model.logits(texts).tolist()),
        "array<double>",
        BATCH_BYTES,
    )
    scored = holdout.select("label", logits_udf("text").alias("logits")).collect()
    if not scored:
        return 1.0
    logits = np.array([row.logits for row in scored])
    num_classes = len(model.languages)
    targets = (
        np.eye(num_classes)[[row.label for row in scored]] * len(scored)
        + 1 / num_classes
    )
    losses = [
        -(targets * _log_softmax(logits / temperature)).sum()
        for temperature in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))
