import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from snapdiff.llm.simhash import (
    chains,
    drop_near_duplicates,
    build_similarity_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_by_repr,
    frame,
    random_words,
    with_clashing_columns,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[pos : pos + 3] for pos in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return components


def find_close_pairs(fingerprints, max_distance):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_at_least_one_chain_satisfies_all_hamming_distance_bounds(distance):
    rng = random.Random(distance)
    mask_chains = chains(0, distance)
    for _ in range(3000):
        diff_bits = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(
            all(
                (diff_bits & mask).bit_count() <= n * distance // len(mask_chains)
                for n, mask in enumerate(chain, 1)
            )
            for chain in mask_chains
        )


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(2, 1024), (2, 16), (3, 64), (0, 16)]
)
def test_similarity_edges_yield_same_components_as_all_pairs(
    spark, distance, bucket_size
):
    rng, fingerprints = random.Random(3), set()
    for centre in (0, -1, 0x1234_5678_9ABC_DEF0):
        variable_bits = rng.sample(range(63), 18)
        fingerprints |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randrange(9)))
            for _ in range(300)
        }
    edges = build_similarity_edges(
        frame(spark, [(value,) for value in fingerprints], "fingerprint long"),
        distance,
        bucket_size,
    )
    edges = edges.collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )
    assert len(edges) < len(fingerprints)


def test_near_duplicate_groups_match_brute_force(spark):
    rows = list(EDGE_CASE_ROWS)
    for n in range(120):
        words = random_words(n % 4, 500)
        words[n * 3] = f"Edit{n % 50}"
        rows.append((1000 - n, " ".join(words)))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = connected_components(
        fingerprints, find_close_pairs(set(fingerprints), 2)
    )
    doc_fingerprints = [
        (doc_id, value) for (doc_id, _), value in zip(rows, fingerprints, strict=True)
    ]
    expected = [
        (
            doc_id,
            value,
            min(
                (
                    i
                    for i, other in doc_fingerprints
                    if other in components[value] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in doc_fingerprints
    ]
    actual = find_near_duplicate_groups(frame(spark, rows)).collect()
    assert sort_by_repr(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == sort_by_repr(expected)
    assert max(map(len, components.values())) > 5


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = with_clashing_columns(
        frame(spark, [*EDGE_CASE_ROWS, (9, "ONE"), (None, "two words")])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = set(EDGE_CASE_ROWS) - {
        EDGE_CASE_ROWS[1],
        EDGE_CASE_ROWS[2],
        (None, None),
    }
    assert sort_by_repr(
        deduplicated_df.select("doc_id", "text").collect()
    ) == sort_by_repr(expected)
    assert drop_near_duplicates(frame(spark, [])).count() == 0
