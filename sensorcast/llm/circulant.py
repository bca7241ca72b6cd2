"""Near-duplicate documents by circulant MinHash of their four-word shingles.

A MinHash signature usually takes one random permutation of all shingles per coordinate. Here
two serve for all: the first scatters the shingles once, and coordinate k is the smallest value
that the second one, shifted circularly by k, gives to any of them. Bands of a few coordinates
put similar documents into common blocks, and full shingle sets confirm every link.

Blocks of near copies would hold a number of pairs that grows with the square of their size. So
in each block all documents are compared with one of them, the hub. That settles most: a
document linked with the hub is in its group. Those left are judged by what sets them apart from
the majority of the hub's documents. The one closest to that majority is compared with all others.
Two documents that it leaves apart can only be linked if they share shingles that the majority
lacks, or lack the same ones. Such documents are compared pair by pair where they are few, and
where they are many they form the blocks of the next step.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorcast.llm import textscan
from sensorcast.llm.components import add_links, component_of, connected_components
from sensorcast.llm.ngram_join import FILTER_BITS, membership, shingle_sets
from sensorcast.session import materialize
from sensorcast.sources.tables import table_path

SHINGLE_WORDS = 4
# Two documents are linked when they share so many percent of the shingles that either has.
PERCENT = 80
# A pair that is just similar enough has no band in common with a probability of 3e-6.
BANDS, BAND_ROWS = 24, 4
# So many documents are compared with one hub in one task.
HUB_MEMBERS = 2000
# Blocks of so many documents, if the hubs leave them open, are compared pair by pair. The number
# doubles with every step, so that the steps come to an end.
SMALL_BLOCK = 40
SLICE = 1 << 15

# Constants of a 32-bit mixing function that is a permutation of all 32-bit numbers.
MULTIPLY = np.uint32(0x7FEB352D), np.uint32(0x846CA68B)


def _permute(values: np.ndarray, spare: np.ndarray) -> None:
    """Replace 32-bit values by their places in a fixed random permutation of all of them."""
    for shift, factor in ((16, MULTIPLY[0]), (15, MULTIPLY[1]), (16, None)):
        np.right_shift(values, np.uint32(shift), out=spare)
        values ^= spare
        if factor is not None:
            values *= factor


def signatures(shingles: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """The MinHash signatures of sets ``shingles[bounds[i]:bounds[i + 1]]``, none of them empty."""
    # The first permutation: the hashes' upper halves, scattered once more.
    columns = (shingles >> np.uint64(32)).astype(np.uint32)
    _permute(columns, np.empty_like(columns))
    out = np.full((length, len(bounds) - 1), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(columns), SLICE):
        part = columns[start:start + SLICE]
        sets = slice(int(np.searchsorted(bounds, start, "right")) - 1,
                     int(np.searchsorted(bounds, start + len(part), "left")))
        firsts = np.maximum(bounds[sets], start) - start
        value, spare = np.empty_like(part), np.empty_like(part)
        for k in range(length):
            np.subtract(part, np.uint32(k), out=value)  # the circular shift
            _permute(value, spare)
            np.minimum(out[k, sets], np.minimum.reduceat(value, firsts), out=out[k, sets])
    return out


def sketch(docs: DataFrame) -> DataFrame:
    """``doc`` of each row, its shingle count ``n_shingles``, set hashes ``low`` and ``high``, ``bands``."""
    codes = textscan.GRAM_CODES

    def measure(column: pa.Array) -> list[pa.Array]:
        sizes, sums, bands = [np.zeros(0, np.int64)], [np.zeros((2, 0), np.uint64)], [np.zeros(0, np.uint64)]
        for _, found, bounds in shingle_sets(column, SHINGLE_WORDS):
            sizes.append(np.diff(bounds))
            total = np.zeros((2, len(bounds) - 1), np.uint64)
            filled = sizes[-1] > 0
            if len(found):
                starts = bounds[:-1][filled]
                for k in range(2):
                    total[k, filled] = np.add.reduceat(textscan.mix(found * codes[k]), starts)
                minima = signatures(found, np.append(starts, len(found)), BANDS * BAND_ROWS)
                parts = minima.reshape(BANDS, BAND_ROWS, -1) * codes[:BAND_ROWS, None]
                own = np.arange(BANDS, dtype=np.uint64)[:, None]
                bands.append(textscan.mix(parts.sum(1) + own).T.ravel())
            sums.append(total)
        sizes, (low, high) = np.concatenate(sizes), np.concatenate(sums, 1).view(np.int64)
        ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))])
        return [pa.array(sizes), pa.array(low), pa.array(high),
                textscan.lists(np.concatenate(bands).view(np.int64), ends, pa.int64())]

    long = T.LongType()
    return textscan.map_text(docs, "text", ["doc"], [
        T.StructField("n_shingles", long), T.StructField("low", long), T.StructField("high", long),
        T.StructField("bands", T.ArrayType(long))], measure)


def _of_several_groups(rows: DataFrame, by: str) -> DataFrame:
    """``rows`` (with ``component``) of the blocks that hold several components, with their ``crowd``."""
    several = (rows.groupBy(by).agg(F.count(F.lit(1)).alias("crowd"), F.min("component").alias("first"),
                                    F.max("component").alias("last"))
               .where("first < last").select(by, "crowd"))
    return rows.join(several, by)


def hub_pairs(rows: DataFrame) -> DataFrame:
    """Each document (``a``) of a block with the block's hub (``b``), every pair once.

    ``rows`` has (block, doc, component, crowd). The hub is the document with the most company in all
    of its blocks: in a group of near copies, one close to the others.
    """
    company = rows.groupBy("doc").agg(F.sum("crowd").alias("company"))
    hubs = (rows.join(company, "doc").groupBy("block")
            .agg(F.max(F.struct("company", "doc")).alias("hub")).select("block", F.col("hub.doc").alias("b")))
    return (rows.join(hubs, "block").where("doc <> b").select(F.col("doc").alias("a"), "b")
            .distinct().withColumn("spread", F.lit(True)))


def block_pairs(rows: DataFrame) -> DataFrame:
    """All pairs (a, b) of documents of one block and different components."""
    side = lambda x: rows.select("block", F.col("doc").alias(x), F.col("component").alias(f"of_{x}"))
    return (side("a").join(side("b"), "block").where("of_a <> of_b and a < b")
            .select("a", "b").distinct().withColumn("spread", F.lit(False)))


def _similar(overlap, size, other):
    """Whether two sets of these sizes are linked if they share ``overlap`` shingles."""
    return (100 + PERCENT) * overlap >= PERCENT * (size + other)


def compare(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compare the full shingle sets of ``pairs`` (a, b, spread); ``texts`` has (doc, text).

    Returns (a, b, spread, linked, size, hub_size, overlap, own, lacked), where ``own`` holds the
    shingles that only ``a`` has and ``lacked`` those that only ``b`` has. A hub's text is sent once
    to each task that compares its members, and read there before them.
    """
    load = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / HUB_MEMBERS).cast("int").alias("parts"))
    members = (pairs.join(load, "b").join(texts.withColumnRenamed("doc", "a"), "a")
               .select("b", F.pmod(F.xxhash64("a"), "parts").cast("int").alias("part"), "a", "spread", "text"))
    hubs = (load.join(texts.withColumnRenamed("doc", "b"), "b")
            .select("b", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                    F.lit(None).cast(texts.schema["doc"].dataType).alias("a"), F.lit(False).alias("spread"), "text"))

    def run(batches):
        hub, theirs = None, []
        for batch in batches:
            hubs, is_hub = batch.column("b").to_pylist(), batch.column("a").is_null().to_pylist()
            rows, numbers, own, lacked = [], [], [], []
            for first, found, bounds in shingle_sets(batch.column("text"), SHINGLE_WORDS):
                for i, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True), first):
                    mine = found[start:end]
                    if is_hub[i]:
                        if hubs[i] != hub:
                            hub, theirs = hubs[i], []
                        theirs.append(mine.copy())
                        continue
                    # Rows that share a key are one document: each of its texts can make the link.
                    for other in theirs:
                        at = np.searchsorted(other, mine)
                        shared = np.append(other, 0)[at] == mine
                        shared &= at < len(other)
                        only = np.ones(len(other), bool)
                        only[at[shared]] = False
                        size, overlap = len(mine), int(shared.sum())
                        rows.append(i)
                        numbers.append((overlap > 0 and _similar(overlap, size, len(other)),
                                        size, len(other), overlap))
                        own.append(mine[~shared])
                        lacked.append(other[only])
            flat = lambda x: textscan.lists(np.concatenate([np.zeros(0, np.uint64), *x]).view(np.int64),
                                            np.cumsum([0, *map(len, x)]), pa.int64())
            linked, *sizes = np.array(numbers, np.int32).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(rows, pa.int32())) for c in ("a", "b", "spread")),
                 pa.array(linked > 0), *(pa.array(x) for x in sizes), flat(own), flat(lacked)],
                ["a", "b", "spread", "linked", "size", "hub_size", "overlap", "own", "lacked"])

    key = texts.schema["doc"].dataType.simpleString()
    return (members.unionByName(hubs).repartition("b", "part")
            .sortWithinPartitions("b", "part", F.col("a").isNotNull()).mapInArrow(
                run, f"a {key}, b {key}, spread boolean, linked boolean, size int, hub_size int,"
                     " overlap int, own array<long>, lacked array<long>"))


def texts_of(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that occur in ``pairs``, and a few more.

    A Bloom filter of their keys picks them where they are read, so that no other text is moved.
    """
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    shared = docs.sparkSession.sparkContext.broadcast(membership(ids))
    places = [F.shiftrightunsigned(F.xxhash64("doc", F.lit(k)), 64 - FILTER_BITS) for k in range(2)]

    def pick(batches):
        for batch in batches:
            wanted = np.ones(len(batch), bool)
            for k in (2, 3):
                at = batch.column(k).to_numpy()
                wanted &= (shared.value[at >> 6] >> (at & 63)) & 1 == 1
            yield batch.select(["doc", "text"]).filter(pa.array(wanted))

    return docs.select("doc", "text", *places).where("doc is not null and text is not null").mapInArrow(
        pick, docs.schema)


def from_majority(compared: DataFrame) -> DataFrame:
    """Restate what sets each document apart from its hub as what sets it apart from the majority.

    The majority has the hub's shingles without those that more than half of the hub's documents
    lack, and with those that more than half of them have in common beyond the hub.
    """
    half = compared.groupBy("b").agg((F.count(F.lit(1)) / 2).alias("half"))
    common = lambda c: (compared.select("b", F.explode(c).alias("x")).groupBy("b", "x").count().join(half, "b")
                        .where("count > half").groupBy("b").agg(F.collect_list("x").alias(f"most_{c}")))
    filled = lambda c: F.coalesce(c, F.array().cast("array<long>"))
    joined = (compared.join(common("own"), "b", "left").join(common("lacked"), "b", "left")
              .withColumns({c: filled(c) for c in ("most_own", "most_lacked")}))
    both = lambda x, y: F.array_union(F.array_except(x, f"most_{x}"), F.array_except(f"most_{y}", y))
    return joined.select(
        "a", "b", "component", "size", both("own", "lacked").alias("own"), both("lacked", "own").alias("lacked"),
        (F.col("hub_size") + F.size("most_own") - F.size("most_lacked")).alias("hub_size")
    ).withColumn("overlap", F.col("size") - F.size("own"))


def nearest_pairs(compared: DataFrame) -> DataFrame:
    """Each document (``a``) with the one of the same hub that is closest to the majority (``b``)."""
    apart = (F.size("own") + F.size("lacked")) / F.col("size")
    nearest = compared.groupBy("b").agg(F.min(F.struct(apart.alias("apart"), "a", "component")).alias("x"))
    return (compared.join(nearest, "b").where("component <> x.component")
            .select("a", F.col("x.a").alias("b")).distinct().withColumn("spread", F.lit(False)))


def shorter_partners(compared: DataFrame) -> DataFrame:
    """Pairs (a, b) that may be linked though neither has an own shingle that the other one shares.

    If ``a`` is too far from the majority to be linked with it, then ``b`` is shorter than the majority,
    and more than 5/9 of the shingles that ``b`` lacks are lacked by ``a`` too. So some of them are
    among the first 4/9.
    """
    a = (compared.where(~_similar(F.col("overlap"), F.col("size"), F.col("hub_size"))
                        & (100 * F.col("overlap") >= PERCENT * F.col("size")))
         .select("a", F.col("b").alias("hub"), "size", "overlap", "component", F.explode("lacked").alias("x")))
    first = F.size("lacked") - F.floor(F.size("lacked") * 100 / (100 + PERCENT)).cast("int")
    b = (compared.where("size < hub_size")
         .select(F.col("a").alias("other"), F.col("b").alias("hub"), F.col("size").alias("other_size"),
                 F.col("overlap").alias("other_overlap"), F.col("component").alias("other_component"),
                 F.explode(F.slice(F.array_sort("lacked"), 1, first)).alias("x")))
    return (a.join(b, ["hub", "x"])
            .where((F.col("component") != F.col("other_component"))
                   & _similar(F.least("overlap", "other_overlap"), F.col("size"), F.col("other_size")))
            .select("a", F.col("other").alias("b")).distinct().withColumn("spread", F.lit(False)))


def own_blocks(compared: DataFrame) -> DataFrame:
    """The documents that share a shingle which the majority of their hub lacks, as blocks.

    Of its own shingles a document must share so many with a linked one that some are among the first.
    """
    least = F.greatest(F.lit(1), F.ceil(F.col("size") * PERCENT / 100) - F.col("overlap")).cast("int")
    first = F.slice(F.array_sort("own"), 1, F.greatest(F.size("own") - least + 1, F.lit(0)))
    rows = compared.select(F.col("a").alias("doc"), "component", "b", F.explode(first).alias("x"))
    return _of_several_groups(rows.select("doc", "component", F.xxhash64("b", "x").alias("block")), "block")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``docs`` its key, ``n_shingles`` and ``component``, the smallest key of its group.

    Documents are linked when they share at least 80 percent of the distinct four-word shingles that
    either has; a text of one to three words has one shingle, its words. A group is all that links
    reach. Null and empty texts have no shingles and are alone. Rows with a null key are alone too,
    with a null component. Rows that share a key count as one document with the links of all.
    An empty table gives an empty result; other columns of ``docs`` are not read.
    """
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    sketches = materialize(sketch(docs), "sketches")
    with_words = sketches.where("doc is not null and n_shingles > 0")
    # One document stands for all with the same set of shingles.
    same = ["n_shingles", "low", "high"]
    classes = materialize(with_words.groupBy(*same).agg(F.min(F.struct("doc", "bands")).alias("x"))
                          .select(*same, F.col("x.doc").alias("first"), "x.bands"), "classes")
    members = with_words.select("doc", *same).join(classes.select(*same, "first"), same)
    twice = (members.groupBy("doc").agg(F.min("first").alias("b"), F.max("first").alias("last"))
             .where("b < last").select("doc", "b"))
    same_key = members.join(twice, "doc").select(F.col("first").alias("a"), "b")

    rows = classes.select(F.col("first").alias("doc"), F.col("first").alias("component"),
                          F.explode("bands").alias("block"))
    pairs = materialize(hub_pairs(materialize(_of_several_groups(rows, "block"), "blocks")), "pairs")
    texts = materialize(texts_of(docs, pairs), "texts")
    known, small = None, SMALL_BLOCK
    while known is None or not pairs.isEmpty():
        compared = materialize(compare(texts, pairs), "compared")
        links = compared.where("linked").select("a", "b")
        known = connected_components(links.union(same_key)) if known is None else add_links(known, links)
        compared = component_of(compared.where("spread"), "a", known, "component")
        compared = materialize(from_majority(_of_several_groups(compared, "b")), "open")
        rows = materialize(own_blocks(compared), "blocks")
        pairs = materialize(reduce(DataFrame.union, [
            hub_pairs(rows.where(F.col("crowd") > small)), block_pairs(rows.where(F.col("crowd") <= small)),
            nearest_pairs(compared), shorter_partners(compared)]), "pairs")
        small *= 2
    groups = classes.select(*same, "first").join(known, F.col("first") == F.col("node"), "left").select(
        *same, F.coalesce("component", "first").alias("component"))
    return (sketches.select("doc", *same).join(groups, same, "left")
            .select(F.col("doc").alias(key), "n_shingles",
                    F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc")).alias("component")))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document; the first of each group is kept."""
    found = near_duplicates(spark.read.parquet(table_path(base_dir, "documents")))
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"),
                        (F.col("doc_id") == F.col("component")).alias("kept"))
