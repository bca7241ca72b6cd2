"""Quality rules for web text: repetition inside a document and boilerplate across documents.

Lines that many documents of one host share, such as menus and licence notes, are not content.
Normalised lines are hashed and counted by distinct document for each host; lines above one
limit for all hosts are taken away, and a document left with too little is rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorcast.llm import textscan
from sensorcast.session import materialize
from sensorcast.sources.tables import table_path

# A line is boilerplate in a host when more distinct documents than this have it, however many
# documents the host has.
LINE_DOCUMENTS = 10
# A document is depleted when less than this is left of its words: the number, and the share.
LEFT_WORDS = 50
LEFT_SHARE = 0.3
MIN_WORDS = 50

_codes = np.arange(256)
NOT_BREAK = _codes != 0x0A
SYMBOLS = np.isin(_codes, np.frombuffer(b"#*$%&|<>", np.uint8))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FIELDS = [*(T.StructField(x, T.LongType()) for x in COUNTS), T.StructField("content", T.LongType()),
          T.StructField("lines", T.ArrayType(T.LongType())),
          T.StructField("line_words", T.ArrayType(T.IntegerType()))]


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _of_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within a row."""
    return textscan.mix(hashes + rows.astype(np.uint64) * textscan.GRAM_CODES[-1])


def measure(column: pa.Array) -> list[pa.Array]:
    """The columns of ``FIELDS`` for one batch of texts."""
    out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(6)]
    lines, line_words, line_counts = [np.zeros(0, np.uint64)], [np.zeros(0, int)], [np.zeros(0, int)]
    for _, data, offsets in textscan.text_slices(column):
        starts, ends, bounds = textscan.spans(data, offsets, textscan.NOT_SPACE)
        words, rows = textscan.hash_spans(data, starts, ends), textscan.row_of(bounds)
        triples = textscan.gram_hashes(words, 3)
        inside = rows[2:] == rows[:len(triples)] if len(triples) else np.zeros(0, bool)
        again = np.flatnonzero(inside)
        again = again[_repeated(_of_row(triples[again], rows[again]))]
        covered = np.zeros(len(words), bool)
        for k in range(3):
            covered[again + k] = True

        begin, end, line_bounds = textscan.spans(data, offsets, NOT_BREAK)
        sizes = np.searchsorted(starts, end) - np.searchsorted(starts, begin)
        line_rows, real = textscan.row_of(line_bounds), sizes > 0
        begin, end, line_rows, sizes = begin[real], end[real], line_rows[real], sizes[real]
        exact = _of_row(textscan.hash_spans(data, begin, end), line_rows)
        distinct = np.bincount(line_rows[np.unique(exact, return_index=True)[1]],
                               minlength=len(bounds) - 1)

        # Case, punctuation and white space don't tell lines apart.
        lower = textscan.LOWER[data]
        plain = textscan.ALPHANUMERIC[lower]
        place = np.concatenate([[0], np.cumsum(plain)])
        normal = textscan.hash_spans(lower[plain], place[begin], place[end])
        content = np.zeros(len(bounds) - 1, np.uint64)
        np.add.at(content, line_rows, normal * textscan.GRAM_CODES[0])

        n_lines = np.bincount(line_rows, minlength=len(bounds) - 1)
        for parts, values in zip(out, (
                np.diff(bounds),
                _per_row(textscan.CODE_POINT[data] & textscan.NOT_SPACE[data], offsets),
                _per_row(SYMBOLS[data], offsets), n_lines - distinct, _per_row(covered, bounds),
                content.view(np.int64)), strict=True):
            parts.append(values)
        lines.append(normal)
        line_words.append(sizes)
        line_counts.append(n_lines)
    ends = np.concatenate([[0], np.cumsum(np.concatenate(line_counts))])
    return [*(pa.array(np.concatenate(x), pa.int64()) for x in out),
            textscan.lists(np.concatenate(lines).view(np.int64), ends, pa.int64()),
            textscan.lists(np.concatenate(line_words), ends, pa.int32())]


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
          line_documents: int = LINE_DOCUMENTS) -> DataFrame:
    """Measures and verdict of every row of ``docs``.

    Returns ``key``, the counts of ``COUNTS``, ``base_failed`` (too short, or over half of the
    words in repeated three-word runs), ``boilerplate_words`` (words on lines above the limit)
    and ``kept``. Copies of a text count as one document of their host, so a page isn't taken
    for boilerplate because it was fetched often. A null host is a host of its own; null and
    empty texts have no words and fail; repeated rows are judged alike.
    """
    measured = materialize(
        textscan.map_text(docs.withColumn("__host", F.col(host).cast("string")), text,
                          [key, "__host"], FIELDS, measure)
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("__host", F.concat(F.lit("h"), F.coalesce("__host", F.lit("")))), "line-hashes")
    lines = measured.select("row", "__host", "content",
                            F.inline(F.arrays_zip(F.col("lines").alias("line"),
                                                  F.col("line_words").alias("words"))))
    common = (lines.select("__host", "line", "content").distinct()
              .groupBy("__host", "line").agg(F.count(F.lit(1)).alias("documents"))
              .where(F.col("documents") > line_documents)
              .select("__host", "line"))
    removed = (lines.join(common, ["__host", "line"]).groupBy("row")
               .agg(F.sum("words").alias("boilerplate_words")))
    taken = F.coalesce("boilerplate_words", F.lit(0))
    left = F.col("n_words") - taken
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    depleted = (taken > 0) & ((left < LEFT_WORDS) | (left < LEFT_SHARE * F.col("n_words")))
    return (measured.join(removed, "row", "left")
            .select(key, *COUNTS, failed.alias("base_failed"), taken.alias("boilerplate_words"),
                    (~failed & ~depleted).alias("kept")))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, with its source as host."""
    return judge(spark.read.parquet(table_path(base_dir, "documents")))
