"""Language identification for texts that may mix languages.

Each language is a distribution over letter trigrams (word borders included), counted over all
labelled texts. A document is modelled as a mixture: every word is drawn from one of the
languages, in proportions that expectation-maximisation estimates from the words' likelihoods.
The set of languages is then the one of highest likelihood after a penalty for each language
beyond the first, so a stray name or quotation does not make a text bilingual.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorcast.llm import textscan
from sensorcast.sources.tables import table_path

UNDETERMINED = "und"
BUCKET_BITS = 16
EM_STEPS = 8
# Log-likelihood that a further language must add, for each unit of log(words).
PENALTY = 2.0
_codes = np.arange(256)
LETTERS = ((_codes >= 0x61) & (_codes <= 0x7A)) | (_codes >= 0x80)


@dataclass
class LanguageModel:
    """Natural-log probabilities of trigram buckets, one row for each language."""
    languages: list[str]
    log_prob: np.ndarray


def trigrams(data: np.ndarray, offsets: np.ndarray):
    """Trigram buckets of all words, where each word begins in them, and the rows' words."""
    data = textscan.LOWER[data]
    starts, ends, bounds = textscan.spans(data, offsets, LETTERS)
    sizes = ends - starts
    now = np.zeros(int(sizes.sum()) + len(starts), np.uint32)
    now[np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)] = data[LETTERS[data]]
    before = np.concatenate([np.zeros(1, np.uint32), now[:-1]])
    earlier = np.concatenate([np.zeros(1, np.uint32), before[:-1]])
    earlier[before == 0] = 0
    code = (now | before << np.uint32(8) | earlier << np.uint32(16)) * np.uint32(0x9E3779B1)
    first = np.cumsum(sizes + 1) - sizes - 1
    return code >> np.uint32(32 - BUCKET_BITS), first, bounds


def _count(batch_texts: pa.Array, labels: pa.Array) -> pa.RecordBatch:
    """Trigram counts of one batch by label."""
    coded = pc.dictionary_encode(labels)
    label = coded.indices.to_numpy(zero_copy_only=False)
    counts = np.zeros((len(coded.dictionary), 1 << BUCKET_BITS), np.int64)
    for row, data, offsets in textscan.text_slices(batch_texts):
        codes, first, bounds = trigrams(data, offsets)
        ends = np.append(first, len(codes))[bounds]
        for i in np.flatnonzero(np.diff(ends)):
            np.add.at(counts[label[row + i]], codes[ends[i]:ends[i + 1]], 1)
    at, bucket = np.nonzero(counts)
    return pa.RecordBatch.from_arrays(
        [coded.dictionary.take(pa.array(at)), pa.array(bucket, pa.int32()),
         pa.array(counts[at, bucket], pa.int64())], ["language", "bucket", "n"])


def train(labelled: DataFrame, text: str = "text", label: str = "lang") -> LanguageModel:
    """Count trigrams over all rows with a text and a label.

    The counts are summed by Spark; what reaches the driver is one number for each language
    and bucket that occurs. Without labelled rows the model has no languages.
    """
    rows = labelled.select(F.col(text), F.col(label)).dropna()
    counts = rows.mapInArrow(lambda batches: (_count(b.column(0), b.column(1)) for b in batches),
                             "language string, bucket int, n long")
    summed = counts.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(summed["language"].to_pylist()))
    table = np.full((len(names), 1 << BUCKET_BITS), 0.5)
    at = np.searchsorted(np.array(names, str), np.array(summed["language"].to_pylist(), str))
    table[at, summed["bucket"].to_numpy()] += summed["n"].to_numpy()
    return LanguageModel(names, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def _mixture(like: np.ndarray, bounds: np.ndarray, shares: np.ndarray):
    """Proportions after expectation-maximisation from ``shares``, and log-likelihoods.

    ``like`` holds each word's likelihoods; every row has words.
    """
    rows, sizes = textscan.row_of(bounds), np.diff(bounds)[:, None]
    for _ in range(EM_STEPS):
        parts = like * shares[rows]
        parts /= parts.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(parts, bounds[:-1], axis=0) / sizes
    return shares, np.add.reduceat(np.log((like * shares[rows]).sum(axis=1)), bounds[:-1])


def _select(like: np.ndarray, bounds: np.ndarray):
    """Proportions of all languages, and those of the selected set (0 outside it)."""
    n, count = len(bounds) - 1, like.shape[1]
    sizes = np.diff(bounds)
    shares, top = _mixture(like, bounds, np.full((n, count), 1 / count, np.float32))
    order = np.argsort(-shares, axis=1, kind="stable")
    rows = textscan.row_of(bounds)
    single = np.add.reduceat(np.log(like[np.arange(len(rows)), order[rows, 0]]), bounds[:-1])
    chosen = np.zeros((n, count), np.float32)
    chosen[np.arange(n), order[:, 0]] = 1
    best, price = single, PENALTY * np.log(sizes + 1)
    for k in range(2, count + 1):
        # No set of k languages explains the words better than all languages together.
        open_rows = np.flatnonzero(top - (k - 1) * price > best)
        if not len(open_rows):
            break
        inside = np.zeros((len(open_rows), count), np.float32)
        np.put_along_axis(inside, order[open_rows, :k], 1 / k, axis=1)
        words = np.repeat(bounds[open_rows] - np.concatenate(
            [[0], np.cumsum(sizes[open_rows])[:-1]]), sizes[open_rows]) + np.arange(
                sizes[open_rows].sum())
        fitted, value = _mixture(like[words] + np.float32(1e-30), np.concatenate(
            [[0], np.cumsum(sizes[open_rows])]), inside)
        value = value - (k - 1) * price[open_rows]
        better = value > best[open_rows]
        best = best.copy()
        best[open_rows[better]] = value[better]
        chosen[open_rows[better]] = fitted[better]
    return shares, chosen


def _word_counts(data: np.ndarray, offsets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The number of words in each row; 0 for rows without a letter."""
    sizes = np.diff(bounds)
    plain = np.add.reduceat(np.append((data | 32) - 97 < 26, False), offsets[:-1]) > 0
    for i in np.flatnonzero((sizes > 0) & ~plain):
        if not any(map(str.isalpha, data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "ignore"))):
            sizes[i] = 0
    return sizes


def has_letter(column: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script; null texts have none."""
    found = np.zeros(len(column), bool)
    for row, data, offsets in textscan.text_slices(column):
        bounds = textscan.spans(textscan.LOWER[data], offsets, LETTERS)[2]
        found[row:row + len(bounds) - 1] = _word_counts(data, offsets, bounds) > 0
    return found


def identify(column: pa.Array, model: LanguageModel):
    """(all proportions, proportions within the selected set) for every text of a column.

    Rows are 0 for null texts, texts without a letter, and models without languages.
    """
    count = len(model.languages)
    shares = np.zeros((len(column), count), np.float32)
    chosen = np.zeros((len(column), count), np.float32)
    for row, data, offsets in textscan.text_slices(column) if count else ():
        codes, first, bounds = trigrams(data, offsets)
        sizes = _word_counts(data, offsets, bounds)
        kept = np.flatnonzero(sizes)
        if not len(kept):
            continue
        score = np.stack([np.add.reduceat(p[codes], first) for p in model.log_prob], axis=1)
        score = np.exp(np.maximum(score - score.max(axis=1, keepdims=True), -60))
        score = score[np.repeat(sizes > 0, np.diff(bounds))]
        found = _select(score, np.concatenate([[0], np.cumsum(sizes[kept])]))
        shares[row + kept], chosen[row + kept] = found
    return shares, chosen


FIELDS = [T.StructField("language", T.StringType()), T.StructField("share", T.DoubleType()),
          T.StructField("languages", T.ArrayType(T.StringType()))]


def _answers(column: pa.Array, model: LanguageModel) -> list[pa.Array]:
    """The columns of ``FIELDS`` for one batch of texts."""
    names = np.array([*model.languages, UNDETERMINED], object)
    if not model.languages:
        return [pa.array([UNDETERMINED] * len(column)), pa.array(np.zeros(len(column))),
                pa.array([[]] * len(column), pa.list_(pa.string()))]
    shares, chosen = identify(column, model)
    known, main = chosen.any(axis=1), chosen.argmax(axis=1)
    rows, members = np.nonzero(chosen)
    return [pa.array(names[np.where(known, main, -1)], pa.string()),
            pa.array(np.clip(shares[np.arange(len(main)), main], 0, 1).astype(float)),
            textscan.lists(names[members], np.searchsorted(rows, np.arange(len(column) + 1)),
                           pa.string())]


def predict(docs: DataFrame, model: LanguageModel, key: str = "doc_id",
            text: str = "text") -> DataFrame:
    """``key``, main ``language``, its ``share`` of the words, and all selected ``languages``.

    Null texts and texts without a letter are ``und`` with share 0. Only the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return textscan.map_text(docs, text, [key], FIELDS, lambda c: _answers(c, shared.value))


def drop_undetermined(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs``, all columns, without the rows in which no language can be told.

    A model without languages can't tell any text's; then only null texts and texts without a
    letter are dropped.
    """
    if not model.languages:
        return textscan.filter_text(docs, text, has_letter)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return textscan.filter_text(docs, text, lambda c: identify(c, shared.value)[1].any(axis=1))


def in_fold(folds: int, fold: int, key: str = "doc_id") -> Column:
    """Whether the CRC-32 of the key as text leaves ``fold``; a null key counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds == fold


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main language of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    model = train(docs.where(~in_fold(5, 0)))
    return predict(docs, model).select(
        "doc_id", in_fold(5, 0).alias("held_out"), F.col("language").alias("lang_pred"),
        F.col("share").alias("score"))
