"""Token sequences in length-delimited binary record files.

A file is a run of frames. A frame holds the payload's length (64 bits), the masked CRC-32C of
these eight bytes, the payload, and its masked CRC-32C, all little-endian: the TFRecord frame.
A payload is one document's token ids, two bytes each where the vocabulary allows it, else
four. An index beside the files, a Parquet table, tells where each document's frame begins, so
readers can fetch documents in any order.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorcast.llm.checksums import crc32c, masked
from sensorcast.llm.tokens import encode_column, read_tokenizer
from sensorcast.session import scratch_path
from sensorcast.sources.tables import table_path

HEAD, TAIL = 12, 4
READ_BYTES = 4 << 20
INDEX_FIELDS = [T.StructField("file_no", T.IntegerType()), T.StructField("file", T.StringType()),
                T.StructField("offset", T.LongType()), T.StructField("frame_bytes", T.LongType()),
                T.StructField("first_token", T.LongType()), T.StructField("n_tokens", T.LongType())]


def frames(payloads: list[bytes]) -> tuple[bytes, np.ndarray]:
    """The payloads framed one after another, and where each frame begins and the last ends."""
    sizes = np.array([len(x) for x in payloads], np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    body = np.frombuffer(b"".join(payloads), np.uint8)
    lengths = sizes.astype("<u8").view(np.uint8)
    heads = np.concatenate([lengths.reshape(-1, 8), masked(crc32c(
        lengths, np.arange(len(sizes) + 1) * 8)).astype("<u4").view(np.uint8).reshape(-1, 4)], axis=1)
    # Payloads of one two-byte id are shorter than a word; their few checksums are made apart.
    crcs = np.zeros(len(sizes), np.uint32)
    long = sizes >= 4
    kept = np.repeat(long, sizes)
    crcs[long] = crc32c(body[kept], np.concatenate([[0], np.cumsum(sizes[long])]))
    crcs[~long] = [_short_crc(payloads[i]) for i in np.flatnonzero(~long)]
    heads = heads.tobytes()
    tails = masked(crcs).astype("<u4").tobytes()
    out = b"".join(part for i, payload in enumerate(payloads) for part in (
        heads[i * HEAD:(i + 1) * HEAD], payload, tails[i * TAIL:(i + 1) * TAIL]))
    return out, bounds + np.arange(len(bounds)) * (HEAD + TAIL)


def _short_crc(payload: bytes) -> int:
    register = 0xFFFFFFFF
    for byte in payload:
        register ^= byte
        for _ in range(8):
            register = register >> 1 ^ (0x82F63B78 if register & 1 else 0)
    return register ^ 0xFFFFFFFF


def unframe(data: bytes, sizes: np.ndarray) -> list[bytes]:
    """The payloads of consecutive frames of the given sizes; raises when one is damaged."""
    ends = np.cumsum(sizes)
    payloads = [data[e - n + HEAD:e - TAIL] for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
    if frames(payloads)[0] != data:
        raise ValueError("a record's length or checksum does not match its contents")
    return payloads


def _id_type(tokenizer_json: str) -> str:
    spec = json.loads(tokenizer_json)
    top = max([*spec["model"]["vocab"].values(), *(x["id"] for x in spec.get("added_tokens", []))])
    return "<u2" if top < 1 << 16 else "<u4"


def write_records(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, and write the ids in ascending order of ``key``.

    Returns the stored index: ``key``, ``file_no``, ``file``, ``offset`` and ``frame_bytes``
    of the frame, ``first_token`` (ids before it in the file) and ``n_tokens``. Files follow
    each other in key order. Null and empty texts consist of the end id; rows of equal keys
    stand side by side in the order of their texts, null keys first. ``path`` must be a folder
    that all executors reach. A repeated task writes a file of its own, and only the files that
    the index names count.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    kind = _id_type(tokenizer_json)
    end = np.array([end_id], kind).tobytes()
    schema = T.StructType([docs.schema[key], *INDEX_FIELDS])

    def write(batches):
        context = TaskContext.get()
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        name = f"{context.partitionId():06d}-{context.taskAttemptId()}.records"
        offset = token = 0
        with store.open_output_stream(f"{folder}/{name}") as out:
            for batch in batches:
                for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                    ids = [np.frombuffer(x, "<u4").astype(kind).tobytes() + end
                           for x in encode_column(part.column(1), shared.value)]
                    data, starts = frames(ids)
                    out.write(data)
                    counts = np.array([len(x) // len(end) for x in ids])
                    n = len(ids)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array([context.partitionId()] * n, pa.int32()),
                         pa.array([name] * n), pa.array(starts[:-1] + offset),
                         pa.array(np.diff(starts)), pa.array(np.cumsum(counts) - counts + token),
                         pa.array(counts)], schema.fieldNames())
                    offset += len(data)
                    token += int(counts.sum())

    ordered = (docs.select(key, text).repartitionByRange(key, F.xxhash64(text))
               .sortWithinPartitions(key, text))
    ordered.mapInArrow(write, schema).write.parquet(f"{path}/index")
    return docs.sparkSession.read.schema(schema).parquet(f"{path}/index")


def read_records(index: DataFrame, path: str, tokenizer_json: str, key: str = "doc_id") -> DataFrame:
    """``key``, ``start`` (ids of all documents before it) and ``tokens`` of indexed documents.

    ``index`` may be any part of the stored index, in any order; ``tokens`` holds unsigned
    32-bit integers. Lengths and checksums are verified.
    """
    kind = _id_type(tokenizer_json)
    schema = T.StructType([index.schema[key], T.StructField("start", T.LongType()),
                           T.StructField("tokens", T.BinaryType())])

    def read(batches):
        store, folder = fs.FileSystem.from_uri(path)
        for batch in batches:
            files = batch.column("file").to_pylist()
            offsets, sizes = (batch.column(x).to_numpy() for x in ("offset", "frame_bytes"))
            i = 0
            while i < len(files):
                j, ahead = i + 1, int(sizes[i])
                while (j < len(files) and files[j] == files[i] and ahead < READ_BYTES
                       and offsets[j] == offsets[i] + ahead):
                    ahead += int(sizes[j])
                    j += 1
                with store.open_input_file(f"{folder}/{files[i]}") as source:
                    data = source.read_at(ahead, int(offsets[i]))
                tokens = [np.frombuffer(x, kind).astype("<u4").tobytes()
                          for x in unframe(data, sizes[i:j])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), batch.column("start").slice(i, j - i),
                     pa.array(tokens, pa.binary())], schema.fieldNames())
                i = j

    # One row for each file: the ids in all files before it.
    totals = index.groupBy("file_no").agg(F.sum("n_tokens").alias("n"))
    before = totals.select("file_no", (F.sum("n").over(Window.orderBy("file_no")) - F.col("n"))
                           .alias("before"))
    places = (index.join(before, "file_no")
              .select(key, (F.col("first_token") + F.col("before")).alias("start"), "file",
                      "offset", "frame_bytes"))
    files = max(1, totals.count())
    return (places.repartition(files, "file").sortWithinPartitions("file", "offset")
            .mapInArrow(read, schema))


def recorded_documents(spark: SparkSession, base_dir: str, path: str | None = None,
                       tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's ids to record files and report what reading them back gives."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    tokenizer = read_tokenizer("byte_bpe_50k.json", tokenizer_dir)
    path = path or scratch_path(spark, "token-records")
    found = read_records(write_records(docs, path, tokenizer), path, tokenizer)
    return found.select("doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                        F.crc32("tokens").alias("ids_crc32"))
