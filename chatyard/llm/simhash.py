"""Near-duplicate detection with SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance ``2r`` if and only if some *variant* is within distance
``r`` of both. Each distinct fingerprint therefore emits every variant in its Hamming ball, and
fingerprints are matched on equal variants.

The ball is large (2,081 variants for a distance of four), so it is only expanded after the shuffle.
Variants are partitioned by *cell*, the XOR of their fixed-width bit slices. A single row represents
all variants of a fingerprint in one cell, and the receiving task expands and sorts them. Flipping
any bit changes the cell, so a large cluster of near-duplicates spreads across cells without skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from chatyard.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    ranges,
    run_offsets,
    run_starts,
)
from chatyard.llm.batches import (
    sections,
    text_column,
    rebatch_by_key,
    with_kernel_columns,
)
from chatyard.llm.joins import skew_aware_join
from chatyard.llm.rows import pack_row
from chatyard.llm.texts import TextBuffer
from chatyard.operators.components import connected_components
from chatyard.staging import Staging, materialize

BITS = 64
HASH_SEED = 42
#: Target number of variants per cell. A task sorts all of a cell's variants at once.
CELL_VARIANTS = 1 << 19
MIN_CELL_BITS = 10
#: A task compacts and flushes its edge buffer when it reaches this size.
MAX_BUFFERED_EDGES = 1 << 20


def with_fingerprint(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add ``fingerprint``, the 64-bit SimHash of ``text`` as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles,
    including duplicates. Words are split on ASCII whitespace and only A-Z are lowercased. A text
    shorter than a shingle counts as one shingle, and null or blank text has fingerprint zero.
    """
    kernel = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_kernel_columns(docs, text_column(), kernel, "fingerprint long")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, ignoring other columns.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Null and blank texts are duplicates of each
    other. Rows are matched on text alone, even if they are duplicated or share an id.
    ``component_id`` is null only if every id in the component is null. Empty input gives no rows.
    """
    clustered = _with_representative(docs, lit(0), shingle_words, max_distance)
    return clustered.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    Rows are returned unchanged. Ties are broken by a hash of the text, then of the whole row.
    """
    text_hash = xxhash64(text_column())
    clustered = _with_representative(docs, text_hash, shingle_words, max_distance)
    representatives = (
        clustered.filter(col("member") == col("leader")).select("member").distinct()
    )
    rows = docs.select(_member_key(text_hash).alias("member"), pack_row(docs))
    first_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    return (
        rows.groupBy("member")
        .agg(first_row)
        .join(representatives, "member", "semi")
        .select("row.*")
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, count: int, max_distance: int
) -> DataFrame:
    """Return edges ``a``, ``b`` connecting near-duplicates among ``count`` distinct fingerprints.

    A dense cluster has far more edges than nodes, so each task reduces its verified edges to star
    graphs, pairing every fingerprint with the smallest one in its local component. The result has
    the same connected components as the full graph.
    """
    flips = _hamming_ball_masks(math.ceil(max_distance / 2))
    cell_bits = max(MIN_CELL_BITS, (count * len(flips) // CELL_VARIANTS).bit_length())
    flips = flips[np.argsort(_assign_cell(flips, cell_bits))]

    slices = (
        shiftrightunsigned("fingerprint", shift) for shift in range(0, BITS, cell_bits)
    )
    base_cell = reduce(lambda a, b: a.bitwiseXOR(b), slices).bitwiseAND(
        (1 << cell_bits) - 1
    )
    cell_deltas = lit(np.unique(_assign_cell(flips, cell_bits)).tolist()).cast(
        "array<long>"
    )
    return (
        fingerprints.select(
            "fingerprint", base_cell.alias("own"), explode(cell_deltas).alias("move")
        )
        .select(col("own").bitwiseXOR(col("move")).alias("cell"), "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(
            partial(_link_cells, flips, cell_bits, max_distance), "a long, b long"
        )
    )


def _member_key(tiebreaker: Column) -> Column:
    """Build a row's sort key, with null ids last. A group's smallest key is its representative."""
    is_null_id = col("doc_id").isNull()
    return struct(is_null_id.alias("unnamed"), "doc_id", tiebreaker.alias("tiebreak"))


def _with_representative(
    docs: DataFrame, tiebreaker: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``member`` and the group representative, ``leader``."""
    fingerprinted = with_fingerprint(
        docs.select("doc_id", "text"), shingle_words
    ).select("doc_id", "fingerprint", _member_key(tiebreaker).alias("member"))
    with Staging(docs.sparkSession) as staging:
        rows = staging.keep(fingerprinted)
        min_member = F.min("member").alias("least")
        size = F.count("*").alias("size")
        fingerprints, metrics = staging.keep_and_measure(
            rows.groupBy("fingerprint").agg(min_member, size), count=F.count("*")
        )
        edges = find_fingerprint_edges(fingerprints, metrics["count"], max_distance)
        components = connected_components(edges, staging).toDF(
            "fingerprint", "component"
        )
        assignments = staging.keep(
            fingerprints.join(components, "fingerprint", "left").withColumn(
                "component", coalesce("component", "fingerprint")
            )
        )
        representatives = assignments.groupBy("component").agg(
            F.min("least").alias("leader"), F.count("*").alias("fingerprints")
        )
        lookup = staging.keep(
            skew_aware_join(assignments, representatives, "component", "fingerprints")
        )
        clustered = skew_aware_join(rows, lookup, "fingerprint", "size").select(
            *rows.columns, "leader"
        )
        return materialize(clustered, "near-duplicates")


def _compute_fingerprints(chunk: pa.Array, shingle_words: int) -> list[np.ndarray]:
    # Sections overlap by shingle_words - 1 words, so every shingle falls in exactly one section.
    overlap_pattern = rb"(?<=\S)(?:\s++\S++){%d}(?=\s++\S)" % (shingle_words - 1)
    margins = sum(
        _compute_bit_margins(section, shingle_words)
        for section in sections(chunk, overlap_pattern)
    )
    return [np.packbits(margins > 0, bitorder="little").view("<i8")]


def _compute_bit_margins(chunk: pa.Array, shingle_words: int) -> np.ndarray:
    """Return the count of ones minus zeros in the shingle hashes, per text and bit position."""
    words = TextBuffer(pc.ascii_lower(chunk)).words()
    word_buffer = TextBuffer(words.strings(), after=b" ")
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = ranges(words.bounds[:-1], shingle_counts)
    ends = np.minimum(
        starts + shingle_words, np.repeat(words.bounds[1:], shingle_counts)
    )

    raw = word_buffer.raw
    spans = zip(
        word_buffer.bounds[starts].tolist(), (word_buffer.bounds[ends] - 1).tolist()
    )
    hashes = np.array(
        [xxh64_intdigest(raw[start:end], HASH_SEED) for start, end in spans], "<u8"
    )
    # A histogram of byte values gives the counts for eight bits in one pass.
    byte_to_bits = np.arange(256)[:, None] >> np.arange(8) & 1
    bin_offsets = 256 * parent_indices(sizes_to_offsets(shingle_counts))
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(chunk)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return 2 * np.hstack(bit_counts) - shingle_counts[:, None]


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return all XOR masks that flip at most ``radius`` bits."""
    bit_sets = (
        c for size in range(radius + 1) for c in combinations(range(BITS), size)
    )
    return np.array(
        [sum(1 << bit for bit in bit_set) for bit_set in bit_sets], np.uint64
    )


def _assign_cell(values: np.ndarray, cell_bits: int) -> np.ndarray:
    slices = (values >> shift for shift in range(0, BITS, cell_bits))
    return (reduce(np.bitwise_xor, slices) & (1 << cell_bits) - 1).astype(np.int64)


def _link_cells(
    flips: np.ndarray,
    cell_bits: int,
    max_distance: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Expand variants cell by cell and yield edges connecting fingerprints that share a variant."""
    flip_deltas = _assign_cell(flips, cell_bits)
    edges = []
    n_buffered = 0
    for table in rebatch_by_key(batches, "cell"):
        cells = table["cell"].to_numpy()
        fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
        cell_deltas = cells ^ _assign_cell(fingerprints, cell_bits)
        flip_starts = flip_deltas.searchsorted(cell_deltas)
        flip_counts = flip_deltas.searchsorted(cell_deltas, "right") - flip_starts
        for start, end in pairwise(run_offsets(cells)):
            sources = np.repeat(fingerprints[start:end], flip_counts[start:end])
            variants = (
                sources ^ flips[ranges(flip_starts[start:end], flip_counts[start:end])]
            )
            edges.append(_find_verified_collisions(sources, variants, max_distance))
            n_buffered += len(edges[-1])
            if n_buffered >= MAX_BUFFERED_EDGES:
                yield _reduce_to_star_edges(np.concatenate(edges))
                edges, n_buffered = [], 0
    if n_buffered:
        yield _reduce_to_star_edges(np.concatenate(edges))


def _find_verified_collisions(
    sources: np.ndarray, variants: np.ndarray, max_distance: int
) -> np.ndarray:
    """Pair each fingerprint that shares a variant with the fingerprint nearest to that variant.

    Any two near-duplicate fingerprints have a variant halfway between them. The fingerprint nearest
    to it is within range of both, so these edges give the same components as comparing all pairs.
    """
    order = np.argsort(variants)
    is_run_start = run_starts(variants[order])
    collisions = order[~(is_run_start & np.append(is_run_start[1:], True))]
    sources = sources[collisions]
    variants = variants[collisions]
    order = np.lexsort((sources, np.bitwise_count(sources ^ variants), variants))
    sources = sources[order]
    bounds = run_offsets(variants[order])
    nearest = np.repeat(sources[bounds[:-1]], np.diff(bounds))
    distance = np.bitwise_count(nearest ^ sources)
    return np.column_stack([nearest, sources])[
        (distance > 0) & (distance <= max_distance)
    ]


def _reduce_to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Drop duplicate and redundant edges by pairing each node with its component's minimum."""
    nodes, endpoints = np.unique(edges.view(np.int64), return_inverse=True)
    root = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        endpoints = root[endpoints]
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[root[is_leaf]], "b": nodes[is_leaf]})
