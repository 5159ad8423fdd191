"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995; Volf, 2002).

Each byte is decomposed into eight binary *decisions*, identified by their bit prefixes. Every
decision has its own tree, whose nodes at depth ``d`` represent the ``d`` preceding bytes. A node
predicts the next bit from its counts with the Krichevsky-Trofimov (KT) estimator, and averages that
estimate with the product of its children's probabilities. The root is therefore a mixture over all
trees of all depths.

The probabilities depend only on counts, not on observation order, so the model can be computed from
a table of n-gram counts. An n-gram is packed into an integer with the target byte as the most
significant byte, followed by its context, most recent byte first. A node is encoded the same way,
as a decision followed by its context.

Subtrees are keyed by decision and the two most recent context bytes, and are weighted in parallel.
At depth four each has at most 65,536 leaves, regardless of the corpus. The two levels above them
have at most 255 * 257 nodes and are shared by all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    getbit,
    inline,
    lit,
    log10,
    shiftleft,
    shiftright,
    struct,
    when,
)

from chatyard.llm.arrays import run_offsets, segment_sums
from chatyard.llm.batches import rebatch_by_key
from chatyard.llm.texts import TextBuffer
from chatyard.staging import Staging

#: Start padding and end-of-text marker. This byte never occurs in valid UTF-8.
BOUNDARY_BYTE = b"\xff"
SUBTREE_DEPTH = 2
MAX_DEPTH = 6


def extract_byte_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, pa.Array]:
    """Return ``(offsets, ngrams)`` with one n-gram per byte and per end-of-text marker."""
    offsets, ngrams = TextBuffer(
        texts, before=BOUNDARY_BYTE * depth, after=BOUNDARY_BYTE
    ).windows(depth + 1)
    return offsets, pa.array(ngrams)


def compute_ngram_log_probs(
    counts: DataFrame, depth: int, staging: Staging
) -> DataFrame:
    """Add ``log10p``, the fully trained model's log probability of each byte given its context.

    ``counts`` has one row per n-gram (``unit``) with its training count (``trained``, may be zero).
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {SUBTREE_DEPTH} to {MAX_DEPTH} bytes")
    decisions = staging.keep(counts).select(
        "*", inline(_bit_decisions(col("unit"), depth))
    )
    bit, train_count = col("bit"), col("trained")
    leaves = decisions.groupBy("node").agg(
        F.sum((1 - bit) * train_count).alias("zeros"),
        F.sum(bit * train_count).alias("ones"),
    )
    subtrees = (
        staging.keep(leaves)
        .withColumn("subtree", shiftright("node", 8 * (depth - SUBTREE_DEPTH)))
        .repartition("subtree")
        .sortWithinPartitions("node")
    )

    roots = subtrees.mapInArrow(
        partial(_compute_subtree_roots, depth),
        "node long, zeros long, ones long, weighted double",
    )
    totals = (F.sum(name).alias(name) for name in ("zeros", "ones", "weighted"))
    parents = roots.groupBy(shiftright("node", 8).alias("node")).agg(*totals)
    parents = parents.toArrow().sort_by("node")
    parent_level = _TreeLevel.weighing(
        *_extract_nodes_and_counts(parents), parents["weighted"].to_numpy()
    )

    predictions = subtrees.mapInArrow(
        partial(_predict, depth, [parent_level, parent_level.above()]),
        "node long, zero double, one double",
    )
    log10p = F.sum(log10(when(bit == 1, col("one")).otherwise(col("zero"))))
    return (
        decisions.join(predictions, "node")
        .groupBy(*counts.columns)
        .agg(log10p.alias("log10p"))
    )


def _bit_decisions(ngram: Column, depth: int) -> Column:
    """Decompose an n-gram into eight structs of leaf ``node`` and observed ``bit``."""
    byte = shiftright(ngram, 8 * depth)
    context = ngram % 256**depth

    def build_decision(bits_left: int) -> Column:
        node = shiftleft(shiftright(byte + 256, bits_left), 8 * depth) + context
        return struct(node.alias("node"), getbit(byte, lit(bits_left - 1)).alias("bit"))

    return array(*map(build_decision, range(8, 0, -1)))


@dataclass(frozen=True)
class _TreeLevel:
    """The sorted nodes at one depth of the context tree."""

    nodes: np.ndarray
    #: Counts of zeros and ones observed at each node.
    tallies: np.ndarray
    #: Natural log of the weighted probability of the observed bits.
    weighted: np.ndarray
    #: Posterior mixture weights of the node's own estimate and of its children.
    shares: np.ndarray

    @classmethod
    def weighing(
        cls, nodes: np.ndarray, counts: np.ndarray, child_log_probs: np.ndarray
    ) -> _TreeLevel:
        log_terms = np.column_stack(
            [_kt_log_probability(counts), child_log_probs]
        ) - math.log(2)
        log_probs = np.logaddexp(*log_terms.T)
        return cls(nodes, counts, log_probs, np.exp(log_terms - log_probs[:, None]))

    def above(self) -> _TreeLevel:
        offsets = run_offsets(self.nodes >> 8)
        parents = self.nodes[offsets[:-1]] >> 8
        return self.weighing(
            parents,
            segment_sums(self.tallies, offsets),
            segment_sums(self.weighted, offsets),
        )

    def mix(self, nodes: np.ndarray, child_probs: np.ndarray) -> np.ndarray:
        """Return P(0) and P(1) at ``nodes`` by mixing their KT estimates with ``child_probs``."""
        indices = self.nodes.searchsorted(nodes)
        counts = self.tallies[indices]
        weights = self.shares[indices]
        estimates = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 1)
        return weights[:, :1] * estimates + weights[:, 1:] * child_probs


def _kt_log_probability(counts: np.ndarray) -> np.ndarray:
    """Compute the Krichevsky-Trofimov log probability of a sequence from its bit counts."""
    zeros, ones = counts.T
    gamma_args = pa.array(np.concatenate([zeros + 0.5, ones + 0.5, zeros + ones + 1]))
    encoded = gamma_args.dictionary_encode()
    log_gamma = np.array([math.lgamma(x) for x in encoded.dictionary.to_pylist()])
    lgamma_zeros, lgamma_ones, lgamma_total = log_gamma[
        encoded.indices.to_numpy()
    ].reshape(3, -1)
    return lgamma_zeros + lgamma_ones - lgamma_total - math.log(math.pi)


def _extract_nodes_and_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["node"].to_numpy(), np.column_stack([table["zeros"], table["ones"]])


def _build_levels(leaves: pa.Table, depth: int) -> list[_TreeLevel]:
    """Build subtree levels bottom-up. ``leaves`` must contain whole subtrees."""
    nodes, counts = _extract_nodes_and_counts(leaves)
    levels = [
        _TreeLevel(
            nodes,
            counts,
            _kt_log_probability(counts),
            np.tile([1.0, 0.0], (len(nodes), 1)),
        )
    ]
    for _ in range(depth - SUBTREE_DEPTH):
        levels.append(levels[-1].above())
    return levels


def _compute_subtree_roots(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for leaves in rebatch_by_key(batches, "subtree"):
        roots = _build_levels(leaves, depth)[-1]
        columns = [roots.nodes, *roots.tallies.T, roots.weighted]
        yield pa.record_batch(columns, names=["node", "zeros", "ones", "weighted"])


def _predict(
    depth: int, shared: list[_TreeLevel], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for leaves in rebatch_by_key(batches, "subtree"):
        nodes = leaves["node"].to_numpy()
        probabilities = np.zeros((len(leaves), 2))
        for height, level in enumerate(_build_levels(leaves, depth) + shared):
            probabilities = level.mix(nodes >> 8 * height, probabilities)
        yield pa.record_batch([nodes, *probabilities.T], names=["node", "zero", "one"])
