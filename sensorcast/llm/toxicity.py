"""Severity of toxic language by cumulative-link ordinal regression.

One weighted sum of sparse text features is compared with ordered thresholds, one between each
two grades, so all grades share the weights. The output is the expected grade. Features are
the words of a text and their first letters, which catch inflected forms never seen in training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorcast.llm import textscan
from sensorcast.session import materialize
from sensorcast.sources.tables import table_path

# The model is fitted to about this many labelled texts, picked by a hash of their keys.
TRAINING_TEXTS = 20_000
FEATURES = 2048
PREFIX_BYTES = (4, 5, 6)
# Features in fewer training texts say nothing about other texts.
MIN_TEXTS = 3
# Chi-squared above which a feature's link with the label is no chance (one in a thousand).
SIGNIFICANT = 10.83
GRADES = 4
TOXIC_SEVERITY = 0.5
STEPS = 600
RIDGE = 1e-6


@dataclass
class SeverityModel:
    """Feature hashes in ascending order, their weights, and the thresholds between grades."""
    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def features(data: np.ndarray, offsets: np.ndarray):
    """Feature hashes of each kind with the row of each: whole words, then their prefixes."""
    data = textscan.LOWER[data]
    starts, ends, bounds = textscan.spans(data, offsets, textscan.ALPHANUMERIC)
    rows = textscan.row_of(bounds)
    yield textscan.hash_spans(data, starts, ends), rows
    for n in PREFIX_BYTES:
        long = ends - starts > n
        yield textscan.mix(textscan.hash_spans(data, starts[long], starts[long] + n)
                           + np.uint64(n)), rows[long]


def _present(column: pa.Array, wanted: np.ndarray | None = None):
    """(row, feature) pairs, each once; features are hashes, or places in ``wanted``."""
    if wanted is not None:
        likely = np.zeros(1 << 16, bool)
        likely[(wanted >> np.uint64(48)).astype(np.int64)] = True
    for first, data, offsets in textscan.text_slices(column):
        all_rows, all_found = [], []
        for found, rows in features(data, offsets):
            if wanted is not None:
                near = np.flatnonzero(likely[(found >> np.uint64(48)).astype(np.int64)])
                found, rows = found[near], rows[near]
                at = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
                same = wanted[at] == found
                found, rows = at[same], rows[same]
            all_rows.append(rows)
            all_found.append(found)
        rows, found = np.concatenate(all_rows), np.concatenate(all_found)
        order = np.lexsort([found, rows])
        rows, found = rows[order], found[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (found[1:] != found[:-1])
        yield first + rows[new], found[new]


def _count(texts: pa.Array, toxic: pa.Array) -> pa.RecordBatch:
    """In how many texts, and in how many toxic ones, each feature occurs."""
    label = toxic.to_numpy(zero_copy_only=False)
    parts = [(found, label[rows]) for rows, found in _present(texts)]
    found = np.concatenate([np.zeros(0, np.uint64), *(x[0] for x in parts)])
    values, at = np.unique(found, return_inverse=True)
    hits = np.concatenate([np.zeros(0), *(x[1] for x in parts)])
    return pa.RecordBatch.from_arrays(
        [pa.array(values.view(np.int64)), pa.array(np.bincount(at, minlength=len(values))),
         pa.array(np.bincount(at, hits, minlength=len(values)).astype(np.int64))],
        ["feature", "texts", "toxic"])


def fit(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_features: int):
    """Weights and thresholds of the proportional-odds model, by penalised gradient descent.

    Row i has the features ``columns[rows == i]`` and the grade ``grades[i]``.
    """
    top = int(grades.max())
    share = np.array([(grades <= k).mean() for k in range(top)])
    values = np.concatenate([np.zeros(n_features), np.log(share / (1 - share))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    logistic = lambda x: 1 / (1 + np.exp(-np.clip(x, -40, 40)))
    for step in range(1, STEPS + 1):
        weights, cuts = values[:n_features], values[n_features:]
        score = np.bincount(rows, weights[columns], minlength=len(grades))
        upper = logistic(np.append(cuts, np.inf)[grades] - score)
        lower = logistic(np.append(-np.inf, cuts)[grades] - score)
        chance = np.maximum(upper - lower, 1e-12)
        slope = np.concatenate([
            np.bincount(columns, (1 - upper - lower)[rows], minlength=n_features),
            np.bincount(grades, -upper * (1 - upper) / chance, minlength=top + 1)[:top]
            + np.bincount(grades, lower * (1 - lower) / chance, minlength=top + 1)[1:]])
        slope = slope / len(grades)
        slope[:n_features] += RIDGE * weights
        # Adam steps, after which the thresholds are put in order again.
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        values = values - 0.1 * (mean / (1 - 0.9 ** step)) / (
            np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        values[n_features:] = np.maximum.accumulate(values[n_features:]) + np.arange(top) * 1e-6
    return values[:n_features], values[n_features:]


def train(labelled: DataFrame, text: str = "text", toxic: str = "toxic", key: str = "doc_id",
          training_texts: int = TRAINING_TEXTS, n_features: int = FEATURES) -> SeverityModel | None:
    """Fit the model to texts labelled toxic (1) or not (0); None when one kind is missing.

    Labels that only tell toxic from clean are graded by how many telling features a toxic text
    has, in three equal groups: grade 0 is clean, 1 to 3 are toxic of rising severity.
    """
    rows = labelled.select(key, F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic"))
    rows = rows.where("text is not null and toxic in (0, 1)")
    total = rows.count()
    part = int(1e6 * min(1, training_texts / max(1, total)))
    sample = materialize(rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < part)
                         .select("text", "toxic"), "labelled-texts")
    counts = (sample.mapInArrow(lambda bs: (_count(b.column(0), b.column(1)) for b in bs),
                                "feature long, texts long, toxic long")
              .groupBy("feature").agg(F.sum("texts").alias("n"), F.sum("toxic").alias("k")))
    n, positive = sample.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    if not positive or positive == n:
        return None
    base = positive / n
    # Chi-squared of feature and label, for features more frequent in toxic texts.
    telling = (counts.where((F.col("n") >= MIN_TEXTS) & (F.col("k") > base * F.col("n")))
               .select("feature", (F.pow(F.col("k") - base * F.col("n"), 2)
                                   / (F.col("n") * base * (1 - base))).alias("chi"))
               .where(F.col("chi") > SIGNIFICANT)
               .orderBy(F.desc("chi"), "feature").limit(n_features).toArrow())
    wanted = np.sort(telling["feature"].to_numpy().view(np.uint64))
    if not len(wanted):
        return None

    def pick(batches):
        for batch in batches:
            pairs = list(_present(batch.column(0), wanted))
            at = np.concatenate([x[0] for x in pairs] or [np.zeros(0, int)])
            found = np.concatenate([x[1] for x in pairs] or [np.zeros(0, int)])
            bounds = np.searchsorted(at, np.arange(len(batch) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), textscan.lists(found, bounds, pa.int32())], ["toxic", "found"])

    table = sample.mapInArrow(pick, "toxic int, found array<int>").toArrow()
    label = table["toxic"].to_numpy()
    found = table["found"].combine_chunks()
    sizes = found.value_lengths().to_numpy()
    grades = np.zeros(len(label), np.int64)
    bad = np.flatnonzero(label == 1)
    rank = np.argsort(np.argsort(sizes[bad], kind="stable"), kind="stable")
    grades[bad] = 1 + rank * (GRADES - 1) // len(bad)
    weights, cuts = fit(np.repeat(np.arange(len(label)), sizes), found.flatten().to_numpy(),
                        grades, len(wanted))
    return SeverityModel(wanted, weights, cuts)


def severity(column: pa.Array, model: SeverityModel | None) -> np.ndarray:
    """Expected grade of each text; 0 for null texts, texts without a telling feature and
    without a model."""
    out = np.zeros(len(column))
    for rows, found in _present(column, model.features) if model else ():
        some = np.unique(rows)
        score = np.bincount(rows, model.weights[found], minlength=len(column))[some]
        out[some] = (1 / (1 + np.exp(np.clip(model.thresholds - score[:, None], -40, 40)))).sum(axis=1)
    return out


def score_texts(docs: DataFrame, model: SeverityModel | None, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """``key``, ``severity`` (0 to the highest grade) and ``toxic`` of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = textscan.map_text(docs, text, [key], [T.StructField("severity", T.DoubleType())],
                               lambda column: [pa.array(severity(column, shared.value))])
    return scored.withColumn("toxic", F.col("severity") >= TOXIC_SEVERITY)


def drop_toxic(docs: DataFrame, model: SeverityModel | None, text: str = "text") -> DataFrame:
    """``docs``, all columns, without the rows whose text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return textscan.filter_text(docs, text, lambda c: severity(c, shared.value) < TOXIC_SEVERITY)


def labelled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with a toxicity label; a document labelled twice counts twice."""
    labels = spark.read.parquet(table_path(base_dir, "labels")).select("doc_id", "toxic")
    return spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text").join(
        labels, "doc_id")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxic severity of every document, learned from the labelled ones."""
    return score_texts(spark.read.parquet(table_path(base_dir, "documents")),
                       train(labelled_documents(spark, base_dir)))
