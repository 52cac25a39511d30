"""Mix sources by target weight, interleaving them evenly across the training schedule.

Each source is reshuffled per epoch, concatenated, and split into blocks with a fixed word count.
The schedule is a sequence of slots. Each slot is assigned a source by mapping its van der Corput
point through the cumulative weights, and a source's n-th slot gets its n-th block. The points form
a low-discrepancy sequence, so any range of slots is within a few blocks of the target mix.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    sqrt,
)

from penumbra.functions.expressions import uniform
from penumbra.llm.tables import (
    document_key,
    materialize_with_row_ids,
    select_documents_by_key,
    with_offsets,
)
from penumbra.llm.texts import count_words
from penumbra.runtime.frames import collect_bounded, create_small_dataframe
from penumbra.runtime.storage import stored

Source = str | None
# A source-to-weight mapping, or a function from the sorted sources (nulls last) to their weights.
Weights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]

QUOTA_SCHEMA = (
    "source string, stream int, documents long, source_size long, target double, quota long,"
    " first_block long, blocks long"
)


@dataclass(frozen=True)
class Mix:
    """A sampling plan for a training data mix.

    Attributes:
        pieces: Document spans assigned to each slot.
        sizes: Row id, document key and word count for each input row.
        quotas: One row per source, with schema ``QUOTA_SCHEMA``.
    """

    docs: DataFrame
    key: Column
    id_col: str
    pieces: DataFrame
    sizes: DataFrame
    quotas: DataFrame

    def schedule(self) -> DataFrame:
        """Return the training schedule as spans of ``words`` words starting at ``first_word``.

        ``slot`` and ``position`` define the order. Slot numbers may have gaps. All blocks are the
        same length, except for the last block of each source.
        """
        doc_id = col("key.id").alias(self.id_col)
        return self.pieces.select(
            "slot", "position", "key.source", doc_id, "epoch", "first_word", "words"
        )

    def usage(self) -> DataFrame:
        """Return each input row's id, word count (``size``) and sampled word count (``taken``).

        Each row also includes the ``source_size`` and ``target`` of its source.
        """
        sampled_words = self.pieces.groupBy("row").agg(F.sum("words").alias("taken"))
        return _with_quotas(
            self.sizes.join(sampled_words, "row", "left"), self.quotas
        ).select(
            col("key.id").alias(self.id_col),
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
        )

    def documents(self) -> DataFrame:
        """Return the full input rows, once for each time they are sampled.

        A document truncated by its source's quota is included if at least half of it is sampled.
        """
        sampled = self.pieces.groupBy("row", "epoch", "key", "size").agg(
            F.sum("words").alias("words")
        )
        return select_documents_by_key(
            self.docs, self.key, sampled.filter("2 * words >= size")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: int = 1,
    *,
    block_words: int = 2048,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mix:
    """Plan a mix of ``total_share`` times the corpus word count.

    No word is used more than ``max_epochs`` times. Each source contributes its target, rounded to
    a whole word; see :func:`capped_targets`. Null is treated as a regular source, and sources
    missing from ``weights`` get weight 0. Texts with no words are never sampled, and duplicate
    rows count as separate documents. The plan is deterministic for a given seed and input,
    regardless of row order or partitioning.
    """
    if total_share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "total_share must be at least 0, max_epochs and block_words at least 1"
        )
    spark = docs.sparkSession
    key = document_key(id_col, text_col).withField(
        "source", col(source_col).cast("string")
    )
    sizes = materialize_with_row_ids(
        docs.select(key.alias("key"), count_words(text_col).alias("size"))
    )

    totals = sizes.groupBy("key.source").agg(count("*"), F.sum("size"))
    totals = sorted(
        collect_bounded(totals, "sources"), key=lambda row: (row[0] is None, row[0])
    )
    sources, doc_counts, word_counts = (
        [row[field] for row in totals] for field in range(3)
    )
    source_weights = (
        weights(sources)
        if callable(weights)
        else [weights.get(name, 0) for name in sources]
    )
    caps = [max_epochs * size for size in word_counts]
    targets = capped_targets(source_weights, caps, total_share * sum(word_counts))
    word_quotas = [round(target) for target in targets]
    block_counts = [-(-quota // block_words) for quota in word_quotas]
    block_offsets = accumulate(block_counts, initial=0)
    rows = zip(
        sources,
        range(len(sources)),
        doc_counts,
        word_counts,
        targets,
        word_quotas,
        block_offsets,
        block_counts,
    )
    quotas = create_small_dataframe(spark, rows, QUOTA_SCHEMA)

    spans = _split_into_blocks(_with_quotas(sizes, quotas), block_words, seed)
    scheduled = spans.join(
        _ranked_slots(quotas, sum(block_counts)), ["stream", "block"]
    )
    return Mix(docs, key, id_col, stored(scheduled), sizes, quotas)


def capped_targets(
    weights: Sequence[float], caps: Sequence[int], total: float
) -> list[float]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other sources.

    If the caps of all sources with nonzero weight sum to less than ``total``, each gets its cap.
    """
    if len(weights) != len(caps) or not all(
        0 <= weight < math.inf for weight in weights
    ):
        raise ValueError("each source needs a finite weight of at least 0")
    active_weights = {i: Fraction(weight) for i, weight in enumerate(weights) if weight}
    remaining = Fraction(total)
    remaining_weight = sum(active_weights.values())
    targets = [0.0] * len(caps)
    for i in sorted(active_weights, key=lambda i: caps[i] / active_weights[i]):
        target = min(caps[i], remaining * active_weights[i] / remaining_weight)
        targets[i] = float(target)
        remaining = remaining - target
        remaining_weight = remaining_weight - active_weights[i]
    return targets


def _with_quotas(df: DataFrame, quotas: DataFrame) -> DataFrame:
    return df.join(broadcast(quotas), col("key.source").eqNullSafe(col("source")))


def _split_into_blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split each source's shuffled documents at block boundaries, returning one row per span."""
    epochs = sequence(lit(0), expr("int((quota - 1) div source_size)"))
    doc_epochs = sizes.filter("size > 0 and quota > 0").withColumn(
        "epoch", explode(epochs)
    )
    num_chunks = ceil(4 * sqrt("documents"))
    doc_offsets = with_offsets(
        doc_epochs.withColumn("draw", uniform(seed, "epoch", "key")),
        "start",
        col("size"),
        group="stream",
        chunk=col("epoch") * num_chunks + floor(col("draw") * num_chunks),
        order=["draw", "key", "row"],
    )
    sampled = doc_offsets.filter("start < quota").withColumn(
        "end", expr("least(start + size, quota)")
    )
    blocks = expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")
    block_start = col("block") * block_words
    start = greatest("start", block_start)
    end = least("end", block_start + block_words)
    return sampled.withColumn("block", explode(blocks)).select(
        *("stream", "block", "row", "key", "size", "epoch"),
        (start - block_start).alias("position"),
        (start - col("start")).alias("first_word"),
        (end - start).alias("words"),
    )


def _ranked_slots(quotas: DataFrame, total_blocks: int) -> DataFrame:
    """Assign each slot to a ``stream``, with its rank within that stream as ``block``.

    Scaled by 2^k, the first 2^k van der Corput points are the bit-reversed integers below 2^k.
    Each source is assigned a range with one integer per block, so it gets exactly one slot per
    block. Slots whose point falls outside every range stay empty.
    """
    bits = max(1, (total_blocks - 1).bit_length())
    point = expr(
        " | ".join(f"((id >> {bit} & 1) << {bits - 1 - bit})" for bit in range(bits))
    )
    slots = quotas.sparkSession.range(2**bits).select("id", point).toDF("slot", "point")

    # Use up to 2^12 equal-width bins to turn the cumulative-weight range join into an equi-join.
    shift = max(0, bits - 12)
    bins = expr(
        f"sequence(first_block >> {shift}, (first_block + blocks - 1) >> {shift})"
    )
    source_bins = quotas.filter("blocks > 0").withColumn("cell", explode(bins))
    assigned = (
        slots.withColumn("cell", shiftright("point", shift))
        .join(broadcast(source_bins), "cell")
        .filter("first_block <= point and point < first_block + blocks")
        .select("stream", "slot")
    )
    chunk = shiftright("slot", bits // 2)
    return with_offsets(
        assigned, "block", lit(1), group="stream", chunk=chunk, order=["slot"]
    )
