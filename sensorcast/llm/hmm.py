"""A hidden Markov language model: latent word classes that follow each other.

A hidden state emits a symbol and chooses the next state. Words seen often enough are symbols of
their own; all others share a symbol with the words of the same ending, within which they are
drawn in proportion to their counts. So every text has an exact probability, which the scaled forward
recursion computes. Training is Baum-Welch: each task computes the expected counts of its
texts, Spark adds them up, and the sums are the next parameters.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorcast.llm import textscan
from sensorcast.llm.language import in_fold
from sensorcast.session import materialize
from sensorcast.sources.tables import table_path

STATES = 8
ENDINGS = 4096
# Words with so many occurrences are symbols of their own. Every task holds their probabilities, so
# beyond OWN_WORDS of them only the more frequent ones are.
OWN_COUNT = 20
OWN_WORDS = 262_144
# Words whose counts every task holds; the counts of all others are joined.
COUNTED_WORDS = 1_000_000
# Each round of training goes over all texts.
ROUNDS = 4
# In training, runs of this many words are sequences of their own.
RUN_WORDS = 128
LANES = 2048
END = np.array([0x5851F42D4C957F2D], np.uint64)


def tokens(column: pa.Array):
    """Word hashes, ending classes and row bounds, slice by slice; every text closes with an end."""
    for _, data, offsets in textscan.text_slices(column):
        data = textscan.LOWER[data]
        starts, ends, bounds = textscan.spans(data, offsets, textscan.NOT_SPACE)
        code = np.zeros(len(starts), np.int64)
        for k in range(1, 4):
            code = code * 257 + np.where(ends - k >= starts, data[np.maximum(ends - k, 0)] + 1, 0)
        yield (np.insert(textscan.hash_spans(data, starts, ends), bounds[1:], END[0]),
               np.insert(code * 0x9E3779B1 >> 7 & (ENDINGS - 1), bounds[1:], 0),
               bounds + np.arange(len(bounds)))


@dataclass
class Vocabulary:
    """Counts of the training words: those of frequent words, and totals by ending.

    ``words`` are hashes in ascending order with their ``counts`` and ``symbols``. The first ``own``
    symbols are words, the others endings; ``log_size`` is, for each ending, log10 of what a
    count + 1 is divided by.
    """
    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    log_size: np.ndarray
    own: int
    total: int
    distinct: int

    @cached_property
    def near(self) -> np.ndarray:
        """Marks the leading bits of all ``words``, which rules out most others."""
        marks = np.zeros(1 << 24, bool)
        marks[(self.words >> np.uint64(40)).astype(np.int64)] = True
        return marks

    def look_up(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count (-1: not held here) and the symbol of each word."""
        counts, symbols = np.full(len(words), -1), self.own + endings
        if len(self.words):
            some = np.flatnonzero(self.near[(words >> np.uint64(40)).astype(np.int64)])
            # Equal words are looked up once.
            different, back = np.unique(words[some], return_inverse=True)
            at = np.minimum(np.searchsorted(self.words, different), len(self.words) - 1)
            same = self.words[at] == different
            found = np.where(same, at, -1)[back]
            some, found = some[found >= 0], found[found >= 0]
            counts[some] = self.counts[found]
            own = self.symbols[found] >= 0
            symbols[some[own]] = self.symbols[found[own]]
        return counts, symbols


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (hash), ``ending`` and number ``n`` of every different token of the texts."""
    def count(batches):
        for batch in batches:
            for words, endings, _ in tokens(batch.column(0)):
                found, first, n = np.unique(words, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(endings[first], pa.int32()), pa.array(n)],
                    ["word", "ending", "n"])

    return (texts.mapInArrow(count, "word long, ending int, n long").groupBy("word")
            .agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))


def build_vocabulary(counts: DataFrame, counted_words: int = COUNTED_WORDS) -> Vocabulary:
    """Totals of all words, and the counts of the most frequent ones, ``counted_words`` at most."""
    levels = (counts.groupBy(F.least("n", F.lit(100_000)).alias("n")).agg(
        F.count(F.lit(1)).alias("words"), F.sum("n").alias("tokens")).toPandas()
        .sort_values("n", ascending=False))
    fits = levels[levels.words.cumsum() <= counted_words]
    least = int(fits.n.min()) if len(fits) else 1 << 62
    held = counts.where(F.col("n") >= least).toArrow()
    words, n = held["word"].to_numpy().view(np.uint64), held["n"].to_numpy()
    order = np.argsort(words)
    words, n, ending = words[order], n[order], held["ending"].to_numpy()[order]
    symbols = np.full(len(words), -1)
    own = np.lexsort([words, -n])[:OWN_WORDS]
    own = np.union1d(own[n[own] >= OWN_COUNT], np.flatnonzero(words == END)).astype(np.int64)
    symbols[own] = np.arange(len(own))
    by_ending = counts.groupBy("ending").agg((F.sum("n") + F.count(F.lit(1))).alias("size")).toArrow()
    size = np.ones(ENDINGS)
    size[by_ending["ending"].to_numpy()] += by_ending["size"].to_numpy()
    np.subtract.at(size, ending[own], n[own] + 1)
    return Vocabulary(words, n, symbols, np.log10(size), len(own), int(levels.tokens.sum()),
                      int(levels.words.sum()))


@dataclass
class Model:
    """Probabilities of the first state, of the next state, and of each state's symbols."""
    first: np.ndarray
    step: np.ndarray
    emit: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Model:
        """Normalise expected counts: a row for each symbol, then transitions, then starts."""
        emit, step, first = counts[:-STATES - 1], counts[-STATES - 1:-1] + 0.1, counts[-1] + 0.1
        # A little of every symbol's overall share keeps each text possible in each state.
        emit = emit + 1e-3 * (emit.sum(axis=1, keepdims=True) + 1) + 1e-6
        return cls((first / first.sum()).astype(np.float32),
                   (step / step.sum(axis=1, keepdims=True)).astype(np.float32),
                   (emit / emit.sum(axis=0)).astype(np.float32))


def expected_counts(symbols: np.ndarray, bounds: np.ndarray, model: Model) -> np.ndarray:
    """Forward-backward over all runs of the texts, laid out as ``Model.from_counts`` reads them."""
    sizes = np.diff(bounds)
    pieces = -(-sizes // RUN_WORDS)
    starts = (np.repeat(bounds[:-1] - (np.cumsum(pieces) - pieces) * RUN_WORDS, pieces)
              + np.arange(pieces.sum()) * RUN_WORDS)
    lengths = np.minimum(np.repeat(bounds[1:], pieces) - starts, RUN_WORDS)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    kinds = len(model.emit)
    out = np.zeros((kinds + STATES + 1, STATES))
    for i in range(0, len(starts), LANES):
        begin, size = starts[i:i + LANES], lengths[i:i + LANES]
        live = np.searchsorted(-size, -np.arange(size[0]), "left")
        forward, emitted, seen = [], [], []
        state = np.broadcast_to(model.first, (len(begin), STATES))
        for t, n in enumerate(live):
            seen.append(symbols[begin[:n] + t])
            emitted.append(model.emit[seen[-1]])
            state = (state[:n] @ model.step if t else state[:n]) * emitted[-1]
            state /= state.sum(axis=1, keepdims=True)
            forward.append(state)
        later = np.ones((live[-1], STATES), np.float32)
        for t in range(len(live) - 1, -1, -1):
            if len(later) < live[t]:
                later = np.concatenate([later, np.ones((live[t] - len(later), STATES), np.float32)])
            both = forward[t] * later
            norm = both.sum(axis=1, keepdims=True)
            forward[t], back = both / norm, later * emitted[t]
            if t:
                reach = back @ model.step.T
                before = forward[t - 1][:live[t]]
                weight = (before * reach).sum(axis=1, keepdims=True)
                out[kinds:-1] += model.step * ((before / weight).T @ back)
                later = reach / reach.max(axis=1, keepdims=True)
        out[-1] += forward[0].sum(axis=0)
        flat, state = np.concatenate(seen), np.concatenate(forward)
        for k in range(STATES):
            out[:kinds, k] += np.bincount(flat, state[:, k], minlength=kinds)
    return out


def log_likelihood(symbols: np.ndarray, bounds: np.ndarray, model: Model) -> np.ndarray:
    """Natural logarithm of each text's probability, by the scaled forward recursion."""
    order = np.argsort(-np.diff(bounds), kind="stable")
    begin, size = bounds[:-1][order], np.diff(bounds)[order]
    total = np.zeros(len(begin))
    state = np.broadcast_to(model.first, (len(begin), STATES))
    for t, n in enumerate(np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), "left")):
        state = (state[:n] @ model.step if t else state[:n]) * model.emit[symbols[begin[:n] + t]]
        scale = state.sum(axis=1, keepdims=True)
        total[:n] += np.log(scale[:, 0])
        state = state / scale
    out = np.empty(len(total))
    out[order] = total
    return out


def first_counts(symbols: np.ndarray, words: np.ndarray, bounds: np.ndarray, kinds: int) -> np.ndarray:
    """Counts to start from, laid out as those of ``expected_counts``.

    Words of one text tend to share a state, so every text is in one state, drawn by its words.
    """
    out = np.zeros((kinds + STATES + 1, STATES))
    states = (textscan.mix(np.add.reduceat(words, bounds[:-1])) % np.uint64(STATES)).astype(np.int64)
    sizes = np.diff(bounds)
    np.add.at(out, (symbols, np.repeat(states, sizes)), 1)
    np.add.at(out, (kinds + states, states), sizes)
    # One step in seven leads to another state.
    out[kinds:-1] += out[kinds:-1].sum(axis=1, keepdims=True) / (6 * STATES)
    return out


def in_long_tasks(texts: DataFrame) -> DataFrame:
    """``texts`` in two partitions for each core at most.

    Every training task passes on a table as large as the vocabulary, however few its texts are. So
    the number of tasks follows the cluster and not the corpus.
    """
    return texts.coalesce(2 * texts.sparkSession.sparkContext.defaultParallelism)


def train(texts: DataFrame, vocabulary: Broadcast, rounds: int = ROUNDS) -> Model:
    """Baum-Welch: ``rounds`` times over all texts, after one pass that deals them to states."""
    kinds = vocabulary.value.own + ENDINGS
    columns = [f"state{k}" for k in range(STATES)]
    model, texts = None, in_long_tasks(texts)
    for _ in range(rounds + 1):
        current = texts.sparkSession.sparkContext.broadcast(model)

        def count(batches, current=current):
            total = np.zeros((kinds + STATES + 1, STATES))
            for batch in batches:
                for words, endings, bounds in tokens(batch.column(0)):
                    symbols = vocabulary.value.look_up(words, endings)[1]
                    total += (first_counts(symbols, words, bounds, kinds) if current.value is None
                              else expected_counts(symbols, bounds, current.value))
            rows = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int32()), *(pa.array(total[rows, k]) for k in range(STATES))],
                ["place", *columns])

        sums = (texts.mapInArrow(count, "place int, " + ", ".join(f"{c} double" for c in columns))
                .groupBy("place").agg(*(F.sum(c).alias(c) for c in columns)).toArrow())
        counts = np.zeros((kinds + STATES + 1, STATES))
        counts[sums["place"].to_numpy()] = np.stack([sums[c].to_numpy() for c in columns], axis=1)
        model = Model.from_counts(counts)
        current.destroy()
    return model


FIELDS = [T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
          T.StructField("log_counts", T.DoubleType()), T.StructField("log_model", T.DoubleType()),
          T.StructField("rare", T.ArrayType(T.LongType()))]


def _score(column: pa.Array, vocabulary: Vocabulary, model: Model) -> list[pa.Array]:
    """The columns of ``FIELDS``: sums over words with counts at hand, and the other words.

    ``log_counts`` adds log10(count + 1); ``log_model`` is the model's score without the
    log10(count + 1) of words that share a symbol.
    """
    parts = [[np.zeros(0, kind)] for kind in (int, int, float, float, int, int)]
    for words, endings, bounds in tokens(column):
        counts, symbols = vocabulary.look_up(words, endings)
        log_count = np.log10(np.maximum(counts, 0) + 1.0)
        within = np.where(symbols >= vocabulary.own,
                          log_count - vocabulary.log_size[np.maximum(symbols - vocabulary.own, 0)], 0)
        rare = counts < 0
        add = lambda values, at=bounds[:-1]: np.add.reduceat(values, at)
        found = (np.diff(bounds), add((~rare).astype(int)), add(log_count),
                 log_likelihood(symbols, bounds, model) / np.log(10) + add(within),
                 add(rare.astype(int)), words[rare].view(np.int64))
        for part, values in zip(parts, found, strict=True):
            part.append(values)
    *sums, sizes, rare = map(np.concatenate, parts)
    return [*map(pa.array, sums), textscan.lists(rare, np.concatenate([[0], np.cumsum(sizes)]), pa.int64())]


def score_texts(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text",
                rounds: int = ROUNDS, counted_words: int = COUNTED_WORDS) -> DataFrame:
    """Train on the texts of ``training`` and score every row of ``docs``.

    Returns ``key``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by single words with one added to each
    count) and ``score`` (log10 probability by the model). Null and empty texts are an end
    alone; repeated rows score alike; without training texts every word is unknown.
    """
    texts = training.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    counts = materialize(count_words(texts), "word-counts")
    context = docs.sparkSession.sparkContext
    vocabulary = build_vocabulary(counts, counted_words)
    shared = context.broadcast(vocabulary)
    model = context.broadcast(train(texts, shared, rounds))
    scored = materialize(
        textscan.map_text(docs, text, [key], FIELDS, lambda c: _score(c, shared.value, model.value))
        .withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"),
                                F.count(F.lit(1)).alias("known")))
    more = F.coalesce("more", F.lit(0.0))
    size = float(np.log10(vocabulary.total + vocabulary.distinct + 1))
    return (scored.join(rare, "row", "left")
            .select(key, "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
                    F.lit(vocabulary.total).cast("long").alias("train_tokens"),
                    (F.col("log_counts") + more - F.col("n_tokens") * size).alias("base_score"),
                    (F.col("log_model") + more).alias("score")))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score of every document by a model of six sevenths of them."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    held_out = in_fold(7, 2)
    return score_texts(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
        "score")
