"""Tests for source mixing: word targets, block packing and schedule balance."""

from collections import Counter, defaultdict

import pytest

from penumbra.llm import plans
from penumbra.llm.mixing import capped_targets, mix_sources
from tests.llm.corpus import documents, sort_rows, generate_text, split_words

ROWS = [
    (n, generate_text(n, 5 + n % 40), None, ["a", "a", "a", "b", None][n % 5])
    for n in range(400)
]
WEIGHTS = {"a": 1, "b": 2, None: 1}


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(documents(spark, ROWS), WEIGHTS, 0.9, 3, block_words=16)


def compute_capped_targets(weights, caps, total):
    capped = set()
    while True:
        remaining = total - sum(caps[i] for i in capped)
        uncapped_weight = sum(w for i, w in enumerate(weights) if i not in capped)
        targets = [
            caps[i] if i in capped else remaining * w / uncapped_weight
            for i, w in enumerate(weights)
        ]
        if not (
            over_cap := {i for i, target in enumerate(targets) if target > caps[i]}
        ):
            return targets
        capped |= over_cap


def test_capped_targets_match_known_values():
    assert capped_targets([5, 2, 1], [10, 50, 1000], 100) == [10, 50, 40]
    assert capped_targets([1, 0, 1], [10, 50, 0], 100) == [10, 0, 0]
    with pytest.raises(ValueError):
        capped_targets([-1], [1], 1)


def test_plan_meets_word_target_for_each_source(spark, corpus_dir, corpus):
    source_sizes = Counter()
    for row in corpus:
        source_sizes[row.source] += len(split_words(row.text))
    sources = [*sorted(filter(None, source_sizes)), None]
    weights = [[5, 2, 1][i % 3] for i in range(len(sources))]
    targets = compute_capped_targets(
        weights,
        [2 * source_sizes[name] for name in sources],
        1.5 * source_sizes.total(),
    )
    targets = dict(zip(sources, (round(target, 6) for target in targets)))

    rows = plans.mix_sources(spark, corpus_dir).collect()
    assert sort_rows((*row[:3], round(row.target, 6)) for row in rows) == sort_rows(
        (
            row.doc_id,
            len(split_words(row.text)),
            source_sizes[row.source],
            float(targets[row.source]),
        )
        for row in corpus
    )
    sampled_words = Counter()
    for row in rows:
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source_size, row.target] += row.taken
    assert all(
        abs(count - target) <= 0.5 for (_, target), count in sampled_words.items()
    )


def test_blocks_are_full_and_use_each_word_once_per_epoch(mix):
    block_sizes, words_used = Counter(), Counter()
    for segment in sorted(mix.schedule().collect(), key=lambda segment: segment[:2]):
        assert segment.position == block_sizes[segment.slot]
        assert segment.first_word == words_used[segment.doc_id, segment.epoch]
        block_sizes[segment.slot] += segment.words
        words_used[segment.doc_id, segment.epoch] += segment.words
    assert sum(size != 16 for size in block_sizes.values()) <= len(WEIGHTS)
    assert sum(
        count != 5 + doc_id % 40 for (doc_id, _), count in words_used.items()
    ) <= len(WEIGHTS)


def test_every_schedule_prefix_approximates_source_weights(mix):
    block_counts = Counter()
    for _, source in sorted(
        mix.schedule().select("slot", "source").distinct().collect()
    ):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - block_counts.total() * w / 4) < 4
            for name, w in WEIGHTS.items()
        )


def test_each_epoch_is_reshuffled(mix):
    epoch_orders = defaultdict(list)
    first_segments_df = mix.schedule().filter("source = 'b' and first_word = 0")
    for segment in first_segments_df.sort("slot", "position").collect():
        epoch_orders[segment.epoch].append(segment.doc_id)
    assert (
        sorted(epoch_orders[0])
        == sorted(epoch_orders[1])
        != epoch_orders[0]
        != epoch_orders[1]
    )


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, mix):
    docs = documents(spark, ROWS[::-1]).repartition(7)
    same_seed_mix, other_seed_mix = (
        mix_sources(docs, WEIGHTS, 0.9, 3, block_words=16, seed=seed)
        for seed in (42, 1)
    )
    expected = sort_rows(mix.schedule().collect())
    assert (
        sort_rows(same_seed_mix.schedule().collect())
        == expected
        != sort_rows(other_seed_mix.schedule().collect())
    )


def test_document_counts_match_usage(mix):
    doc_counts = Counter(row.doc_id for row in mix.documents().collect())
    usage = mix.usage().collect()
    assert all(
        doc_counts[row.doc_id] == int(row.taken / row.size + 0.5) for row in usage
    )
    assert set(doc_counts.values()) == {1, 2, 3} and len(doc_counts) < len(ROWS)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    upsampled_df = mix_sources(
        odd_docs, lambda sources: [1] * len(sources), 2, 2
    ).documents()
    expected = [row for row in odd_docs.collect() if split_words(row.text)]
    assert sort_rows(upsampled_df.collect()) == sort_rows(2 * expected)
    assert plans.build_training_mix(no_docs).usage().collect() == []
