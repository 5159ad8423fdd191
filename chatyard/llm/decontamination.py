"""Find verbatim passages of benchmark items in training documents using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every
suffix of every benchmark item is then searched in every shard for its longest match. Documents are
never shuffled. The benchmark is sent to tasks in size-limited blocks, with one corpus pass each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    struct,
)

from chatyard.llm.arrays import (
    group_distinct_values,
    parent_indices,
    ranges,
    to_list_array,
)
from chatyard.llm.batches import apply_kernel, text_column
from chatyard.llm.rows import pack_row, unpack_row
from chatyard.llm.suffix_array import SuffixArray
from chatyard.llm.texts import ALPHANUMERIC, TextBuffer
from chatyard.staging import materialize

SHARD_BYTES = 4 << 20
BLOCK_BYTES = 16 << 20

_MATCH_RESULT_SCHEMA = """
    n_words long, item_ids array<string>, matches array<struct<
        word long, words long, start long, end long, item_id string, item_word long>>
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document's ``text`` with its overlap with a benchmark (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased. A
    match is at least ``window`` consecutive words of an item, or the entire item if it is shorter.

    - ``matches``: maximal matches in order, each with its first ``word`` and length in ``words``,
      its ``start`` and ``end`` in code points, and its source ``item_id`` and ``item_word``.
    - ``item_ids``: the ids of all matching items, as sorted strings.
    - ``n_words``, ``n_hit`` (words covered by a match), ``longest_match``, and ``contaminated``.

    Null and empty texts on either side have no words and never match. Item ids are deduplicated.
    An item with a null id still matches, but is omitted from ``item_ids``.
    """
    results_df = _search_benchmark(docs, benchmark, window, shard_bytes, block_bytes)
    matches = array_sort("found.matches")
    return unpack_row(
        results_df,
        n_words=col("found.n_words"),
        n_hit=_count_covered_words(matches),
        longest_match=coalesce(array_max("found.matches.words"), lit(0)),
        contaminated=F.size("found.matches") > 0,
        item_ids=array_sort(array_distinct(array_compact("found.item_ids"))),
        matches=matches,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows in which :func:`find_contamination` finds no match, unchanged."""
    results_df = _search_benchmark(docs, benchmark, window, shard_bytes, block_bytes)
    return results_df.filter(F.size("found.matches") == 0).select("row.*")


def _search_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Return each document as a ``row`` struct, with the results from all blocks in ``found``."""
    results_df = docs.select(pack_row(docs))
    for block_index, block in enumerate(
        _iter_benchmark_blocks(benchmark, window, block_bytes)
    ):
        kernel = partial(_search_shard, block)
        found = apply_kernel(
            text_column("row.text"), kernel, _MATCH_RESULT_SCHEMA, max_size=shard_bytes
        )
        if block_index:
            # Materialize the previous pass so that a task never holds more than one block.
            results_df = materialize(results_df, "contamination")
            merged = (
                concat(f"found.{x}", found[x]).alias(x) for x in ("item_ids", "matches")
            )
            found = struct("found.n_words", *merged)
        results_df = results_df.withColumn("found", found)
    return results_df


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by ``matches``, which must be sorted but may overlap."""

    def merge(acc: Column, match: Column) -> Column:
        max_end = greatest(acc["reach"], match["word"] + match["words"])
        new_words = max_end - greatest(acc["reach"], match["word"])
        return struct((acc["words"] + new_words).alias("words"), max_end.alias("reach"))

    zero = lit(0).cast("long")
    return aggregate(matches, struct(zero.alias("words"), zero.alias("reach")), merge)[
        "words"
    ]


class _BenchmarkBlock:
    """The concatenated words of a batch of benchmark items. Suffixes are identified by offset."""

    def __init__(self, items: list[tuple[str | None, str]], window: int) -> None:
        items = sorted(
            items, key=lambda item: (item[0] is None, item[0] or "", item[1])
        )
        self.item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        texts = pc.ascii_lower(pa.array([text for _, text in items], pa.string()))
        words = TextBuffer(texts).words(ALPHANUMERIC)
        self.words, self.vocabulary = words.numbered()
        self.bounds = words.bounds
        self.item_of = parent_indices(words.bounds).astype(np.int32)
        #: Minimum match length for each item, in words.
        self.windows = np.minimum(np.diff(words.bounds), window)


def _iter_benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Yield at least one benchmark block. Only single-item blocks may exceed ``block_bytes``."""
    items, size = [], 0
    items_df = benchmark.select(col("item_id").cast("string"), text_column())
    for item_id, text in items_df.toLocalIterator():
        item_bytes = len(f"{item_id}{text}".encode())
        if items and size + item_bytes > block_bytes:
            yield _BenchmarkBlock(items, window)
            items, size = [], 0
        items.append((item_id, text))
        size += item_bytes
    yield _BenchmarkBlock(items, window)


def _search_shard(block: _BenchmarkBlock, shard: pa.Array) -> list:
    texts = TextBuffer(pc.ascii_lower(shard))
    words = texts.words(ALPHANUMERIC)
    word_ids, vocabulary = words.numbered()
    # Terminate each document with a unique sentinel so that matches cannot span documents.
    index = SuffixArray(
        np.insert(word_ids, words.bounds[1:], len(vocabulary) + np.arange(len(shard)))
    )
    position_to_doc = parent_indices(words.bounds + np.arange(len(shard) + 1))
    word_id_map = (
        pc.index_in(block.vocabulary, value_set=vocabulary).fill_null(-1).to_numpy()
    )
    lengths, sources, windows = _find_longest_matches(
        index, block, word_id_map[block.words]
    )

    # Drop matches that are fully contained in an earlier match.
    starts = np.flatnonzero(lengths)
    ends = starts + lengths[starts]
    starts = starts[ends > np.maximum.accumulate(np.append(0, ends))[:-1]]
    doc = position_to_doc[starts]
    item = block.item_of[sources[starts]]
    first_word = starts - doc
    matches = {
        "word": first_word - words.bounds[doc],
        "words": lengths[starts],
        "start": texts.code_points(doc, words.starts[first_word]),
        "end": texts.code_points(doc, words.ends[first_word + lengths[starts] - 1]),
        "item_id": block.item_ids.take(item),
        "item_word": sources[starts] - block.bounds[item],
    }
    item_bounds, items = _items_by_document(
        windows, position_to_doc[index.positions], len(shard)
    )
    match_bounds = doc.searchsorted(np.arange(len(shard) + 1))
    return [
        np.diff(words.bounds),
        to_list_array(item_bounds, block.item_ids.take(items)),
        to_list_array(match_bounds, pa.record_batch(matches).to_struct_array()),
    ]


def _find_longest_matches(
    index: SuffixArray, block: _BenchmarkBlock, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Search for every suffix of a block, narrowing its suffix array range one word at a time.

    Return the longest match length and its source suffix for each start position in the shard,
    plus a (start slot, end slot, item) row for each matching window.
    """
    lengths, sources = np.zeros((2, len(index.positions)), np.int64)
    windows = [np.zeros((0, 3), np.int64)]
    suffixes = np.arange(len(words))
    low = np.zeros_like(suffixes)
    high = np.full_like(suffixes, len(index.positions))
    depth = 0
    while len(suffixes):
        prev_sizes = high - low
        low, high = index.narrow(low, high, depth, words[suffixes + depth])
        depth += 1
        item, occurs = block.item_of[suffixes], low < high
        windows.append(
            np.column_stack([low, high, item])[occurs & (block.windows[item] == depth)]
        )

        # Ranges at the same depth are identical or disjoint, so no slot is written twice.
        matching = np.flatnonzero(occurs & (block.windows[item] <= depth))
        matching = matching[np.unique(low[matching], return_index=True)[1]]
        sizes = high[matching] - low[matching]
        positions = index.positions[ranges(low[matching], sizes)]
        lengths[positions], sources[positions] = depth, np.repeat(
            suffixes[matching], sizes
        )

        is_active = occurs & (suffixes + depth < block.bounds[item + 1])
        # Prune suffixes that only occur within matches of the preceding suffix: they are redundant.
        is_adjacent = (np.diff(suffixes) == 1) & (np.diff(item) == 0)
        is_contained = is_adjacent & (prev_sizes[1:] == (high - low)[:-1])
        is_active[1:] &= ~(is_contained & (depth > block.windows[item[1:]]))
        suffixes = suffixes[is_active]
        low = low[is_active]
        high = high[is_active]
    return lengths, sources, np.concatenate(windows)


def _items_by_document(
    windows: np.ndarray, slot_to_doc: np.ndarray, n_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group matched items by document, deduplicating windows repeated in a document or item."""
    slots, window_ids = np.unique(windows[:, :2], axis=0, return_inverse=True)
    item_bounds, items = group_distinct_values(window_ids, windows[:, 2], len(slots))
    sizes = slots[:, 1] - slots[:, 0]
    occurrences = slot_to_doc[ranges(slots[:, 0], sizes)], np.repeat(
        np.arange(len(slots)), sizes
    )
    doc_bounds, doc_windows = group_distinct_values(*occurrences, n_docs)
    counts = np.diff(item_bounds)[doc_windows]
    doc = np.repeat(parent_indices(doc_bounds), counts)
    return group_distinct_values(
        doc, items[ranges(item_bounds[doc_windows], counts)], n_docs
    )
