"""The documents that match a set of queries best, by hashed sketches of their largest impacts.

A term's impact in a document is what it adds to the score per unit of its weight. The impacts of
all terms of a document fold into a fixed number of places chosen by hash, and each place keeps the
largest. A query that looks up its terms there can only overrate the document. So the documents of a
batch get upper bounds for all queries at once, by one matrix product, and are scored exactly in the
order of these bounds, until none of them reaches the scores that are already found.

A term that occurs in ``df`` of the ``N`` documents with words weighs
``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``. Its impact for ``tf`` occurrences is
``1000000000 * tf / (1000 * tf + 8 * m)``, where ``m`` is 25 plus 75 times the document's length
relative to the mean; all divisions round down.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorcast.llm import textscan
from sensorcast.session import materialize
from sensorcast.sources.tables import table_path

PLACES = 2048
TOP = 10
# Queries are searched in blocks, so that a block's tables fit into every task's memory.
BLOCK_QUERIES = 512
BLOCK_TERMS = 1 << 18
# Documents scored together, and terms of (document, query) pairs looked up at once.
DOCUMENTS = 2048
LOOKUPS = 1 << 20


def term_counts(column: pa.Array):
    """First row, document lengths, and each document's distinct terms with their occurrences.

    Terms are runs of ASCII letters and digits and of anything beyond ASCII; only A-Z are lower-cased.
    """
    for first, data, offsets in textscan.text_slices(column):
        data = textscan.LOWER[data]
        starts, ends, bounds = textscan.spans(data, offsets, textscan.ALPHANUMERIC)
        terms, rows = textscan.hash_spans(data, starts, ends), textscan.row_of(bounds)
        order = np.lexsort((terms, rows))
        terms, rows = terms[order], rows[order]
        new = np.ones(len(terms), bool)
        new[1:] = (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])
        at = np.flatnonzero(new)
        yield first, np.diff(bounds), rows[at], terms[at], np.diff(np.append(at, len(terms)))


@dataclass
class Queries:
    """A block of queries: the terms of each, with repeats, as numbers of the distinct ``terms``."""
    terms: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    documents: int = 0
    words: int = 0

    @staticmethod
    def of(texts: pa.Array) -> Queries:
        """Queries without terms have none here and match nothing."""
        ids, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, data, offsets in textscan.text_slices(texts):
            data = textscan.LOWER[data]
            starts, ends, bounds = textscan.spans(data, offsets, textscan.ALPHANUMERIC)
            ids.append(textscan.hash_spans(data, starts, ends))
            sizes.append(np.diff(bounds))
        terms, ids = np.unique(np.concatenate(ids), return_inverse=True)
        return Queries(terms, ids, np.concatenate([[0], np.cumsum(np.concatenate(sizes))]))

    def number(self, terms: np.ndarray) -> np.ndarray:
        """The number of each term, -1 for terms of no query."""
        if not len(self.terms):
            return np.full(len(terms), -1)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def lookups(self) -> np.ndarray:
        """How much each place of a sketch counts for each query, for the terms that weigh above 0."""
        out = np.zeros((PLACES, len(self.bounds) - 1), np.float32)
        places = (self.terms % np.uint64(PLACES)).astype(np.int64)[self.ids]
        np.add.at(out, (places, textscan.row_of(self.bounds)), np.maximum(self.weights[self.ids], 0))
        return out


def with_statistics(queries: Queries, docs: DataFrame, text: str) -> Queries:
    """Count documents, words and the documents of each query term over all of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def count(batches):
        found, documents, words = np.zeros(len(shared.value.terms), np.int64), 0, 0
        for batch in batches:
            for _, lengths, _, terms, _ in term_counts(batch.column(0)):
                documents += int((lengths > 0).sum())
                words += int(lengths.sum())
                numbers = shared.value.number(terms)
                found += np.bincount(numbers[numbers >= 0], minlength=len(found))
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(some, [-1, -2])), pa.array(np.append(found[some], [documents, words]))], ["term", "n"])

    rows = (docs.select(text).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
            .toArrow())
    counts = dict(zip(rows["term"].to_pylist(), rows["n"].to_pylist(), strict=True))
    df = np.array([counts.get(i, 0) for i in range(len(queries.terms))], np.int64)
    documents = counts.get(-1, 0)
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1))).astype(np.int64)
    return Queries(queries.terms, queries.ids, queries.bounds, weights, documents, counts.get(-2, 0))


class Search:
    """The best documents so far of each query, over the documents that one task has seen."""

    def __init__(self, queries: Queries, top: int):
        self.queries, self.top = queries, top
        self.lookups = queries.lookups()
        count = len(queries.bounds) - 1
        self.scores = np.zeros((count, top), np.int64)
        self.keys = np.zeros((count, top), np.int64)

    def _exact(self, docs: np.ndarray, which: np.ndarray, codes: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        """The scores of documents for queries, from the impacts of sorted (document, term) codes."""
        queries, n_terms = self.queries, len(self.queries.terms)
        sizes = np.diff(queries.bounds)[which]
        pair = np.repeat(np.arange(len(docs)), sizes)
        inside = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        terms = queries.ids[queries.bounds[which][pair] + inside]
        wanted = docs[pair] * n_terms + terms
        at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
        parts = np.where(codes[at] == wanted, impacts[at] * queries.weights[terms], 0)
        out = np.zeros(len(docs), np.int64)
        np.add.at(out, pair, parts)
        return out

    def _keep(self, keys: np.ndarray, which: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored documents into the best ones; of equal scores the smaller key comes first."""
        some = np.flatnonzero(scores > 0)
        if not len(some):
            return
        touched = np.unique(which[some])
        old = np.repeat(touched, self.top)
        which = np.concatenate([old, which[some]])
        scores = np.concatenate([self.scores[touched].ravel(), scores[some]])
        keys = np.concatenate([self.keys[touched].ravel(), keys[some]])
        order = np.lexsort((keys, -scores, which))
        which, scores, keys = which[order], scores[order], keys[order]
        place = np.arange(len(which)) - np.searchsorted(which, which)
        best = place < self.top
        self.scores[which[best], place[best]], self.keys[which[best], place[best]] = scores[best], keys[best]

    def add(self, keys: np.ndarray, lengths: np.ndarray, rows: np.ndarray, terms: np.ndarray,
            counts: np.ndarray) -> None:
        """Search ``keys``, documents with ``lengths``; ``rows`` and ``terms`` are in ascending order."""
        queries = self.queries
        m = 25 + (75 * lengths * queries.documents) // max(1, queries.words)
        impacts = (1_000_000_000 * counts) // (1000 * counts + 8 * m[rows])
        sketch = np.zeros((len(keys), PLACES), np.float32)
        np.maximum.at(sketch, (rows, (terms % np.uint64(PLACES)).astype(np.int64)), impacts)
        # Single precision may round a bound down; the margin makes up for that.
        bounds = (sketch @ self.lookups) * 1.0001
        numbers = queries.number(terms)
        known = numbers >= 0
        codes, impacts = rows[known] * len(queries.terms) + numbers[known], impacts[known]
        docs, which = np.nonzero((bounds >= self.scores[:, -1]) & (bounds > 0))
        if not len(codes) or not len(docs):
            return
        bounds = bounds[docs, which]
        order = np.argsort(-bounds, kind="stable")
        docs, which, bounds = docs[order], which[order], bounds[order]
        most = max(1, LOOKUPS // int(np.diff(queries.bounds).max()))
        size = max(1, most // 8)
        while len(docs):
            first, size = slice(0, size), min(most, 2 * size)
            self._keep(keys[docs[first]], which[first], self._exact(docs[first], which[first], codes, impacts))
            docs, which, bounds = docs[first.stop:], which[first.stop:], bounds[first.stop:]
            left = bounds >= self.scores[which, -1]
            docs, which, bounds = docs[left], which[left], bounds[left]


def best_of_block(docs: DataFrame, key: str, text: str, queries: Queries, top: int) -> DataFrame:
    """(query, key, score) of the ``top`` documents of each task for each query of a block."""
    shared = docs.sparkSession.sparkContext.broadcast(with_statistics(queries, docs, text))

    def run(batches):
        search = Search(shared.value, top)
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for first, lengths, rows, terms, counts in term_counts(batch.column(1)):
                for start in range(0, len(lengths), DOCUMENTS):
                    end = min(len(lengths), start + DOCUMENTS)
                    a, b = np.searchsorted(rows, [start, end])
                    search.add(keys[first + start:first + end].astype(np.int64), lengths[start:end],
                               rows[a:b] - start, terms[a:b], counts[a:b])
        which, place = np.nonzero(search.scores)
        yield pa.RecordBatch.from_arrays(
            [pa.array(which, pa.int32()), pa.array(search.keys[which, place]),
             pa.array(search.scores[which, place])], ["query", key, "score"])

    return (docs.select(F.col(key).cast("long"), text).where(F.col(key).isNotNull())
            .mapInArrow(run, f"query int, `{key}` long, score long"))


def query_blocks(queries: DataFrame, text: str):
    """The rows of ``queries`` in Arrow tables of bounded size, one at a time."""
    held, size = [], 0
    for row in queries.toLocalIterator(prefetchPartitions=False):
        length = len(row[text] or "")
        if held and (len(held) == BLOCK_QUERIES or size + length > 4 * BLOCK_TERMS):
            yield held
            held, size = [], 0
        held.append(row)
        size += length
    if held:
        yield held


def best_documents(docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", top: int = TOP) -> DataFrame:
    """(``item``, rank, ``key``, score) of the ``top`` documents with a score above 0 for each query.

    Ranks are unique and start at 1; of equal scores the smaller key comes first. Rows of ``docs``
    with the same key are ranked one by one; those with a null key count in the statistics but are not
    ranked. Null texts and texts without terms match nothing, and so do queries without terms. Each row
    of ``queries`` is a query, also if others have its ``item``. Without documents or queries the result
    is empty. Keys are integers; other columns are not read.
    """
    spark, found = docs.sparkSession, []
    kind = queries.schema[item].dataType.simpleString()
    for rows in query_blocks(queries.select(item, text), text):
        block = Queries.of(pa.array([r[text] for r in rows], pa.string()))
        names = spark.createDataFrame([(i, r[item]) for i, r in enumerate(rows)], f"query int, `{item}` {kind}")
        by_score = Window.partitionBy("query").orderBy(F.desc("score"), key)
        best = (best_of_block(docs, key, text, block, top).withColumn("rank", F.row_number().over(by_score))
                .where(F.col("rank") <= top))
        found.append(materialize(best.join(F.broadcast(names), "query").select(item, "rank", key, "score"), "ranked"))
    if not found:
        return spark.createDataFrame([], f"`{item}` {kind}, rank int, `{key}` long, score long")
    return reduce(DataFrame.union, found)


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    read = lambda name: spark.read.parquet(table_path(base_dir, name))
    return best_documents(read("documents"), read("benchmark"))
