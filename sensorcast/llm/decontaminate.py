"""Finding benchmark passages in a corpus by multi-pattern search.

Every window of 13 consecutive words of a benchmark item is a pattern. Texts are searched for
all patterns at once in the manner of Wu and Manber, with words in place of characters: a
shift table over two-word blocks tells how far a search position may jump because no pattern
has that block nearer to its end; where it may not jump, the hash of the window's last and
first blocks selects the patterns to compare, and comparing all their words decides. Many
positions of a batch advance together, so one step is a handful of array operations.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorcast.llm import textscan
from sensorcast.session import materialize
from sensorcast.sources.tables import table_path

WINDOW_WORDS = 13
# One index is broadcast; a larger benchmark is searched in several, one after another.
INDEX_WORDS = 4_000_000
SHIFT_BITS = 18
LANE_WORDS = 256


def words_of(column: pa.Array):
    """Hashed lower-case alphanumeric words of each slice of a text column, with row bounds."""
    for first, data, offsets in textscan.text_slices(column):
        data = textscan.LOWER[data]
        starts, ends, bounds = textscan.spans(data, offsets, textscan.ALPHANUMERIC)
        yield first, textscan.hash_spans(data, starts, ends), bounds


def _code(*words: np.ndarray) -> np.ndarray:
    """The hash of consecutive words, as ``textscan.gram_hashes`` gives it."""
    return textscan.mix(sum(w * textscan.GRAM_CODES[k] for k, w in enumerate(words)))


@dataclass
class PatternTable:
    """Patterns of one length: shift table, buckets sorted by key, and each pattern's items."""
    length: int
    block: int
    shift: np.ndarray
    keys: np.ndarray
    words: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray

    @classmethod
    def build(cls, windows: np.ndarray, items: np.ndarray) -> PatternTable:
        """``windows``: one row of word hashes per pattern; ``items``: the item of each."""
        length = windows.shape[1]
        block = min(2, length)
        order = np.lexsort([items, *windows.T[::-1]])
        windows, items = windows[order], items[order]
        new = np.ones(len(windows), bool)
        new[1:] = (windows[1:] != windows[:-1]).any(axis=1)
        bounds = np.append(np.flatnonzero(new), len(windows))
        patterns = windows[new]
        shift = np.full(1 << SHIFT_BITS, length - block + 1, np.uint8)
        for last in range(block - 1, length):
            codes = _code(*patterns[:, last - block + 1:last + 1].T)
            at = (codes >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)
            shift[at] = np.minimum(shift[at], length - 1 - last)
        keys = _code(*patterns[:, :block].T, *patterns[:, length - block:].T)
        by_key = np.argsort(keys, kind="stable")
        sizes = np.diff(bounds)[by_key]
        item_bounds = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(item_bounds[-1]) - np.repeat(item_bounds[:-1] - bounds[:-1][by_key], sizes)
        return cls(length, block, shift, keys[by_key], patterns[by_key], item_bounds, items[at])

    def search(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position of the first word, pattern) of every occurrence inside the rows."""
        lanes = [np.arange(a + self.length - 1, b, LANE_WORDS)
                 for a, b in zip(bounds[:-1], bounds[1:], strict=True) if b - a >= self.length]
        if not lanes:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        ends = np.concatenate([np.append(x[1:], b) for x, b in zip(
            lanes, bounds[1:][np.diff(bounds) >= self.length], strict=True)])
        at = np.concatenate(lanes)
        codes = textscan.gram_hashes(words, self.block)
        jumps = self.shift[(codes >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)]
        stops = []
        while len(at):
            jump = jumps[at - self.block + 1]
            stops.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            live = at < ends
            at, ends = at[live], ends[live]
        first = np.concatenate(stops) - self.length + 1
        return self._compare(words, first)

    def _compare(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Confirm the stops: patterns of the window's bucket whose words all agree."""
        edge = [*range(self.block), *range(self.length - self.block, self.length)]
        keys = _code(*(words[first + k] for k in edge))
        low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        counts = high - low
        first = np.repeat(first, counts)
        patterns = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        for k in range(self.length):
            same = words[first + k] == self.words[patterns, k]
            first, patterns = first[same], patterns[same]
        return first, patterns


def build_index(texts: list[str], window: int = WINDOW_WORDS) -> list[PatternTable]:
    """Pattern tables of the texts' windows, one for each length that occurs.

    A text of fewer than ``window`` words, but not none, is one pattern of its own length.
    """
    found: dict[int, tuple[list, list]] = {}
    for base, words, bounds in words_of(pa.array(texts, pa.string())):
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            if b > a:
                length = min(window, int(b - a))
                windows = np.lib.stride_tricks.sliding_window_view(words[a:b], length)
                rows, items = found.setdefault(length, ([], []))
                rows.append(windows)
                items.append(np.full(len(windows), base + i))
    return [PatternTable.build(np.concatenate(rows), np.concatenate(items))
            for _, (rows, items) in sorted(found.items())]


def search_texts(column: pa.Array, tables: list[PatternTable], n_items: int):
    """Per slice: first row, row bounds, whether each word is hit, and (row, item) pairs."""
    for first, words, bounds in words_of(column):
        rows = textscan.row_of(bounds)
        edges = np.zeros(len(words) + 1, np.int64)
        pairs = [np.zeros(0, np.int64)]
        for table in tables:
            at, patterns = table.search(words, bounds)
            edges += np.bincount(at, minlength=len(edges))
            edges -= np.bincount(at + table.length, minlength=len(edges))
            sizes = table.item_bounds[patterns + 1] - table.item_bounds[patterns]
            picked = np.arange(sizes.sum()) + np.repeat(
                table.item_bounds[patterns] - np.cumsum(sizes) + sizes, sizes)
            pairs.append(np.unique(np.repeat(rows[at], sizes) * n_items + table.items[picked]))
        yield first, bounds, np.cumsum(edges[:-1]) > 0, np.unique(np.concatenate(pairs))


FIELDS = [T.StructField("n_words", T.LongType()),
          T.StructField("hit_words", T.ArrayType(T.IntegerType())),
          T.StructField("items", T.ArrayType(T.StringType()))]


def _find(column: pa.Array, tables: list[PatternTable], keys: np.ndarray) -> list[pa.Array]:
    """The columns of ``FIELDS`` for one batch of texts."""
    none = np.zeros(0, np.int64)
    counts, hits, hit_sizes, items, item_sizes = [none], [none], [none], [none], [none]
    for _, bounds, hit, pairs in search_texts(column, tables, len(keys)):
        at = np.flatnonzero(hit)
        rows = textscan.row_of(bounds)[at]
        counts.append(np.diff(bounds))
        hits.append(at - bounds[rows])
        hit_sizes.append(np.bincount(rows, minlength=len(bounds) - 1))
        items.append(pairs % len(keys))
        item_sizes.append(np.bincount(pairs // len(keys), minlength=len(bounds) - 1))
    ends = lambda sizes: np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
    return [pa.array(np.concatenate(counts), pa.int64()),
            textscan.lists(np.concatenate(hits), ends(hit_sizes), pa.int32()),
            textscan.lists(keys[np.concatenate(items)], ends(item_sizes), pa.string())]


def benchmark_indexes(benchmark: DataFrame, item: str, text: str, window: int,
                      index_words: int) -> list:
    """Broadcast (pattern tables, item keys as text), each over about ``index_words`` words."""
    context = benchmark.sparkSession.sparkContext
    rows = benchmark.select(F.col(item).cast("string"), text).where(F.col(text).isNotNull())
    out, block, size = [], [], 0

    def close() -> None:
        keys = np.array([x[0] for x in block] or [None], object)
        out.append(context.broadcast((build_index([x[1] for x in block], window), keys)))

    for row in rows.toLocalIterator():
        block.append(row)
        size += 1 + len(row[1]) // 2
        if size >= index_words:
            close()
            block, size = [], 0
    if block or not out:
        close()
    return out


def _search(docs: DataFrame, text: str, keep: list[str], index) -> DataFrame:
    """``keep`` and the columns of ``FIELDS`` for every row, by one index."""
    return textscan.map_text(docs, text, keep, FIELDS, lambda column: _find(column, *index.value))


def _unite(passes: list[DataFrame], keys: list[str]) -> DataFrame:
    """One row for each row searched, with what any of the indexes found in it."""
    together = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name))))
    return (reduce(DataFrame.unionByName, passes).groupBy(*keys, "n_words")
            .agg(together("hit_words").alias("hit_words"), together("items").alias("items")))


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", window: int = WINDOW_WORDS,
                  index_words: int = INDEX_WORDS) -> DataFrame:
    """Where the windows of ``benchmark`` occur in ``docs``.

    Returns, for each row of ``docs``: its key, ``n_words``, ``hit_words`` (positions of the
    words inside an occurrence, ascending) and ``items`` (keys, as text, of the benchmark items
    that occur). Null and empty texts have no words and no hits; items without words are never
    found; repeated rows of either table are kept. The benchmark reaches the tasks as indexes
    of about ``index_words`` words, each searched in a pass of its own, so what is broadcast
    stays bounded whatever the size of the benchmark.
    """
    indexes = benchmark_indexes(benchmark, item, text, window, index_words)
    if len(indexes) == 1:
        return _search(docs, text, [key], indexes[0])
    numbered = materialize(docs.select(key, text, F.monotonically_increasing_id().alias("__row")),
                           "numbered-texts")
    passes = [_search(numbered, text, [key, "__row"], index) for index in indexes]
    return _unite(passes, [key, "__row"]).drop("__row")


def is_contaminated() -> Column:
    """The rule: some word is hit, and at least one word in twenty."""
    hits = F.size("hit_words")
    return (hits > 0) & (20 * hits >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                      window: int = WINDOW_WORDS, index_words: int = INDEX_WORDS) -> DataFrame:
    """``docs``, all columns, without the rows whose text ``is_contaminated`` by ``benchmark``.

    The rule looks at the words that all indexes hit together, so the size of an index doesn't
    change the result.
    """
    indexes = benchmark_indexes(benchmark, "item_id", "text", window, index_words)
    if len(indexes) > 1:
        numbered = materialize(docs.withColumn("__row", F.monotonically_increasing_id()),
                               "numbered-documents")
        passes = [_search(numbered, text, ["__row"], index).where(F.size("hit_words") > 0)
                  for index in indexes]
        found = _unite(passes, ["__row"]).where(is_contaminated())
        return numbered.join(found, "__row", "left_anti").select(*docs.columns)

    def clean(column: pa.Array) -> np.ndarray:
        keep = np.ones(len(column), bool)
        tables, keys = indexes[0].value
        for first, bounds, hit, _ in search_texts(column, tables, len(keys)):
            n_hit = np.diff(np.concatenate([[0], np.cumsum(hit)])[bounds])
            keep[first:first + len(n_hit)] = (n_hit == 0) | (20 * n_hit < np.diff(bounds))
        return keep

    return textscan.filter_text(docs, text, clean)


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contamination verdict of every document: words, hit words and the items found."""
    found = find_passages(spark.read.parquet(table_path(base_dir, "documents")),
                          spark.read.parquet(table_path(base_dir, "benchmark")))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.array_distinct("items")), ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))
