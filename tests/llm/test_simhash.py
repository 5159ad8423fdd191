"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import lower
from xxhash import xxh64_intdigest

from chatyard.llm import simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted,
    documents,
    prose,
    with_extra_columns,
    words_of,
)
from tests.rows import frame, values


def plain_fingerprint(text):
    words = words_of(ascii_lower(text))
    starts = range(max(len(words) - 3, 1)) if words else []
    hashes = [xxh64_intdigest(" ".join(words[n : n + 4]).encode(), 42) for n in starts]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def test_groups_match_pairwise_comparison(any_session):
    base_words = prose("long", 400).split()
    truncated_texts = [" ".join(base_words[: 400 - 3 * n]) for n in range(40)]
    texts = [
        *EDGE_CASE_TEXTS,
        *truncated_texts,
        *map(prose, range(30)),
        prose(3).upper(),
        prose("huge", 250_000),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    ids = range(len(texts))
    expected_edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]

    rows = collect_sorted(
        simhash.find_near_duplicate_groups(documents(any_session, texts))
    )
    assert [row["fingerprint"] % 2**64 for row in rows] == fingerprints
    assert {
        row["doc_id"]: row["component_id"] for row in rows
    } == find_connected_components(ids, expected_edges)


@pytest.mark.parametrize(
    ("distance", "count"), [(0, 0), (1, 0), (3, 0), (4, 0), (4, 10**10)]
)
def test_components_match_pairwise_hamming_search_for_any_bucket_size(
    spark, distance, count
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(25):
        fingerprint = rng.getrandbits(64)
        for _ in range(8):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 6))
            )
            fingerprints.add(fingerprint - 2**63)
    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    edges = simhash.find_fingerprint_edges(
        frame(spark, "fingerprint long", zip(fingerprints)), count, distance
    )
    assert find_connected_components(
        fingerprints, values(edges)
    ) == find_connected_components(fingerprints, expected_edges)


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    cluster = spark.range(2_048).toDF("fingerprint")
    edges = values(simhash.find_fingerprint_edges(cluster, 2_048, 4))
    assert set(find_connected_components(range(2_048), edges).values()) == {0}
    assert len(edges) < 10 * 2_048


def test_keeps_one_row_per_group_with_duplicates_and_nulls(spark):
    a, b, c = map(prose, "abc")
    rows = [
        (5, a),
        (5, a),
        (5, a.upper()),
        (7, a),
        (None, a),
        (5, b),
        (None, c),
        (None, c),
    ]
    docs = frame(spark, "doc_id long, text string", [*rows, (8, None), (9, " ")])
    docs = with_extra_columns(docs, "fingerprint", "component_id", "member", "leader")
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert set(values(deduplicated_df, "fingerprint")) == {"extra"}
    assert values(deduplicated_df, "doc_id", lower("text")) == [
        *sorted([(5, a), (5, b)]),
        (8, None),
        (None, c),
    ]
    assert values(simhash.find_near_duplicate_groups(docs), "component_id") == [
        5
    ] * 6 + [8, 8, None, None]


def test_empty_input_returns_no_rows(spark):
    assert values(simhash.find_near_duplicate_groups(documents(spark, []))) == []
