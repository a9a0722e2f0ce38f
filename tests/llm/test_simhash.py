import random
from collections import Counter

import xxhash

from binledger.llm.hamming_trie import find_spanning_edges
from binledger.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.texts import (
    ascii_lower,
    create_documents_df,
    make_edge_case_rows,
    prose,
    split_words,
)

MASK_64_BITS = 2**64 - 1


def simhash(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_close_pairs(values, max_bits):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) & MASK_64_BITS).bit_count() <= max_bits
    ]


def find_connected_components(values, edges):
    components = {value: frozenset([value]) for value in values}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def documents():
    original = prose(1, 900)
    near_duplicates = [
        (n, f"{original} Added {n} words {n * n}.", "a") for n in range(30)
    ]
    duplicates = [(100 + n, prose(2).upper().replace("É", "é"), "a") for n in range(40)]
    return [
        *near_duplicates,
        *duplicates,
        *((200 + n, prose(n), "b") for n in range(2, 40)),
        *make_edge_case_rows(),
    ]


def test_trie_edges_yield_same_connected_components_as_brute_force(spark_at_scale):
    rng = random.Random(5)
    values = [0, MASK_64_BITS, 1 << 63, *(rng.getrandbits(64) for _ in range(150))]
    for _ in range(500):
        values.append(
            rng.choice(values)
            ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
        )
    values += [0xAB << 56 | rng.getrandbits(56) for _ in range(200)]
    signed = [value - (value >> 63 << 64) for value in set(values)]
    fingerprints = spark_at_scale.createDataFrame(zip(signed), "fingerprint bigint")
    edges = find_spanning_edges(fingerprints, max_bits=3, node_rows=60).collect()
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, find_close_pairs(signed, 3)
    )


def test_groups_match_brute_force_and_deduplication_keeps_one_row_per_group(spark):
    rows = documents()
    fingerprints = [(doc_id, simhash(text)) for doc_id, text, _ in rows]
    distinct_fingerprints = {value for _, value in fingerprints}
    components = find_connected_components(
        distinct_fingerprints, find_close_pairs(distinct_fingerprints, 2)
    )
    assert max(map(len, components.values())) > 2

    def get_min_doc_id(fingerprint):
        return min(
            (
                n
                for n, v in fingerprints
                if v in components[fingerprint] and n is not None
            ),
            default=None,
        )

    docs = create_documents_df(spark, rows, clashing=True)
    actual = [
        (n, value & MASK_64_BITS, component_id)
        for n, value, component_id in find_near_duplicate_groups(docs).collect()
    ]
    assert Counter(actual) == Counter(
        (n, value, get_min_doc_id(value)) for n, value in fingerprints
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    retained_counts = Counter(
        (row.doc_id, components[simhash(row.text)]) for row in deduplicated_df.collect()
    )
    assert retained_counts == Counter(
        {(get_min_doc_id(value), components[value]) for value in distinct_fingerprints}
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
