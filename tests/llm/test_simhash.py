import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from wardcast.llm import queries
from wardcast.llm.graphs import connected_components
from wardcast.llm.pigeonring import Ring, spanning_links
from wardcast.llm.simhash import drop_near_duplicates, fingerprint_of, simhash_groups


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def is_near_duplicate(a: int, b: int) -> bool:
    return ((a ^ b) % 2**64).bit_count() <= 3


@pytest.mark.parametrize("folder", ["small_dir", "odd_text_dir"])
def test_groups_match_brute_force_comparison(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_sample_rows(data_dir)
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if is_near_duplicate(fingerprints[a], fingerprints[b])
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    expected = {
        (n, f"{fingerprints[n]:016x}", component_ids[n], n == component_ids[n])
        for n in fingerprints
    }
    assert (
        set(map(tuple, queries.near_duplicate_groups(spark, data_dir).collect()))
        == expected
    )


@pytest.mark.parametrize("ring", [Ring(), Ring(3, 4, 2), Ring(2, 7, 7), Ring(0, 1, 1)])
def test_pairs_within_max_distance_share_bucket_and_pass_chain_filter(ring):
    bit_combinations = (
        bits
        for n in range(ring.max_distance + 1)
        for bits in combinations(range(64), n)
    )
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )
    is_found = np.zeros(len(differences), bool)
    for start, mask in ring.keys():
        candidate_indices = ring.viable(start, differences)
        is_found[candidate_indices[differences[candidate_indices] & mask == 0]] = True
    assert is_found.all()


def test_chain_filter_prunes_random_bucket_collisions():
    ring = Ring()
    assert {mask.bit_count() for _, mask in ring.keys()} == {32}
    start, mask = ring.keys()[0]
    differences = np.random.default_rng(0).integers(
        0, 2**64, 100_000, np.uint64
    ) & ~np.uint64(mask)
    assert len(ring.viable(start, differences)) < 20


def test_tiling_dense_cluster_preserves_components_with_fewer_edges(spark):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(2)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(0, 62, 4), n % 8)) for n in range(600)
    ]
    fingerprints = {centres[n % 2] ^ mask for n, mask in enumerate(flip_masks)}
    fingerprints_df = table(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = spanning_links(fingerprints_df, Ring(), block_size=8).distinct().collect()
    all_edges = [
        pair for pair in combinations(fingerprints, 2) if is_near_duplicate(*pair)
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, all_edges)
    assert len(edges) < len(all_edges) / 2


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((99, n) for n in range(50, 70)), (7, 7), (80, 80)]
    actual = dict(connected_components(table(spark, "a long, b long", edges)).collect())
    assert actual == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(51, 70), 99], 50
    )


def test_bit_counts_do_not_overflow_on_long_text():
    assert fingerprint_of(b"a " * 140_000, 3) % 2**64 == xxhash.xxh64_intdigest(
        b"a a a", 42
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(0, 3_000)
    rows = [
        (5, text),
        (5, text),
        (9, f"{text} more"),
        (None, text),
        (None, generate_text(1, 50)),
    ]
    docs_df = with_clashing_columns(
        create_documents_df(
            spark, [*rows, (5, generate_text(2, 50)), (7, None), (8, " ")]
        )
    )
    deduplicated_rows = assert_columns_preserved(drop_near_duplicates(docs_df), docs_df)
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter([5, None, 5, 7])


def test_empty_input_returns_no_rows(spark):
    assert simhash_groups(create_documents_df(spark, [])).collect() == []
