"""Tests for SimHash fingerprints and their index against brute-force reference implementations."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, expr, xxhash64

from penumbra.llm import plans, simhash
from penumbra.llm.bit_orders import build_bit_orders, choose_segment_count
from penumbra.llm.gray_index import GrayIndex, gray_rank
from penumbra.llm.tables import work_tables
from penumbra.runtime.frames import create_small_dataframe
from tests.llm.corpus import find_connected_components, sort_rows, split_words


def compute_reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def generate_simhash_codes(count):
    """Generate random fingerprints, chains of their near-duplicates, and a dense cluster near 0."""
    rng = random.Random(7)
    codes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(count // 10))]
    while len(codes) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        codes.append(rng.choice([0, rng.choice(codes), rng.choice(codes)]) ^ flip_mask)
    return sorted(set(codes))


def test_gray_rank_inverts_gray_code(spark):
    numbers_df = spark.range(500).select(xxhash64("id").alias("n"))
    assert numbers_df.filter(gray_rank(expr("n ^ (n >>> 1)")) != col("n")).isEmpty()


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_index_radius_search_matches_brute_force(radius):
    codes = np.array(generate_simhash_codes(700), np.uint64)
    actual = [
        pair for batch in GrayIndex(codes).search(codes, radius) for pair in zip(*batch)
    ]
    within_radius = np.bitwise_count(codes[:, None] ^ codes) <= radius
    assert sorted(actual) == list(zip(*np.nonzero(within_radius)))


@pytest.mark.parametrize("codes", [0, 10**5, 10**7, 10**9, 10**11])
def test_expected_key_collisions_stay_bounded_at_scale(codes):
    bit_orders = build_bit_orders(4, choose_segment_count(codes, 4))
    assert np.mean([codes / 2**order.key_bits for order in bit_orders]) < 300
    assert len(bit_orders) <= 70


@pytest.mark.parametrize(
    "distance, block_size, segments",
    [(4, 7, None), (2, 1000, None), (0, 50, None), (4, 7, 6), (4, 60, 8)],
)
def test_edges_across_blocks_yield_same_components_as_brute_force(
    spark, distance, block_size, segments
):
    codes = generate_simhash_codes(500)
    signed_codes_df = create_small_dataframe(
        spark, [((code + 2**63) % 2**64 - 2**63,) for code in codes], "code long"
    )
    with work_tables(spark) as materialize:
        rows = simhash.find_hamming_edges(
            signed_codes_df, distance, materialize, block_size, segments
        ).collect()
    edges = {(a % 2**64, b % 2**64) for a, b in rows}
    expected = find_connected_components(
        codes, lambda a, b: (a ^ b).bit_count() <= distance
    )
    assert find_connected_components(codes, lambda a, b: (a, b) in edges) == expected


def test_plan_matches_brute_force(spark, corpus_dir, corpus):
    rows = [(row.doc_id, compute_reference_simhash(row.text)) for row in corpus]
    components = find_connected_components(
        {code for _, code in rows}, lambda a, b: (a ^ b).bit_count() <= 4
    )

    def get_min_doc_id(code):
        doc_ids = {
            doc_id for doc_id, other_code in rows if other_code in components[code]
        }
        return min(doc_ids - {None}, default=None)

    expected = [(doc_id, f"{code:016x}", get_min_doc_id(code)) for doc_id, code in rows]
    assert sort_rows(plans.group_near_copies(spark, corpus_dir).collect()) == sort_rows(
        expected
    )


def test_deduplication_keeps_one_row_per_component(odd_docs, no_docs):
    deduped_df = simhash.drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    expected_ids = [1, 4, 5, 5, None, -7, 2**62, 9, 10, 11]
    assert sort_rows(deduped_df.select("doc_id", "key").collect()) == sort_rows(
        (doc_id, "mine") for doc_id in expected_ids
    )
    assert simhash.drop_near_duplicates(no_docs).collect() == []
