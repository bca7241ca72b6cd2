"""Near-duplicate documents by the exact Jaccard similarity of their five-word shingles.

The overlap of two documents is an entry of the product of the document-by-shingle matrix with
its transpose. The product is taken in blocks of columns. Shingles have one global order, rare
ones first, and documents that are similar enough must share one of the first quarter of their
shingles, so the first block holds only those. Its overlap counts, with the sizes of what is
left, bound the full overlap; pairs below the bound that their sizes demand are dropped, and the
remaining columns are multiplied for the others alone. Documents with equal sets are one row.

Groups of near copies would fill the product with pairs that say nothing new. So at first
each column of many documents compares them only with one of them, the hub: the one with the
fewest changes of its own. Documents found to be in one component need no further comparison. Others
with the same hub are compared by columns in an order of their own: first the shingles that the
hub lacks, which tell copies apart. A copy with many changes then leads with shingles that no
other document has, and drops out. Documents with different hubs are paired only by a column that
can be the first one they share, with enough of both behind it.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorcast.llm import textscan
from sensorcast.llm.components import add_links, component_of, connected_components
from sensorcast.session import discard, materialize
from sensorcast.sources.tables import table_path

SHINGLE_WORDS = 5
# Shingles of at least so many documents are ordered by frequency behind all others; of more than
# COMMON_SHINGLES, the most frequent. Which ones they are changes the work, not the result.
COMMON_DOCUMENTS = 8
COMMON_SHINGLES = 1_000_000
# Documents with one common shingle are spread over so many tasks.
SPREAD = 64
# The pairs of so many sets are listed where a shingle's rows meet.
FEW_SETS = 4
# Each task skips repeated sets; it remembers about so many.
SEEN_SETS = 1_000_000
FILTER_BITS = 25
PAIRS_AT_ONCE = 256


@dataclass
class CommonShingles:
    """Hashes of frequent shingles in ascending order, and a level that rises with frequency."""
    hashes: np.ndarray
    levels: np.ndarray

    def level(self, shingles: np.ndarray) -> np.ndarray:
        out = np.zeros(len(shingles), np.int8)
        if len(self.hashes):
            near = np.zeros(1 << 20, bool)
            near[(self.hashes >> np.uint64(44)).astype(np.int64)] = True
            some = np.flatnonzero(near[(shingles >> np.uint64(44)).astype(np.int64)])
            at = np.minimum(np.searchsorted(self.hashes, shingles[some]), len(self.hashes) - 1)
            same = self.hashes[at] == shingles[some]
            out[some[same]] = self.levels[at[same]]
        return out


def shingle_sets(column: pa.Array, words: int = SHINGLE_WORDS):
    """First row, distinct shingles in ascending order, and row bounds, slice by slice."""
    for first, data, offsets in textscan.text_slices(column):
        data = textscan.LOWER[data]
        starts, ends, bounds = textscan.spans(data, offsets, textscan.NOT_SPACE)
        found, bounds = textscan.grams_of_rows(textscan.hash_spans(data, starts, ends), bounds,
                                               words)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            found[a:b].sort()
        new = np.ones(len(found), bool)
        new[1:] = found[1:] != found[:-1]
        new[bounds[:-1][np.diff(bounds) > 0]] = True
        yield first, found[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def common_shingles(docs: DataFrame, text: str) -> CommonShingles:
    """The most frequent shingles, ``COMMON_SHINGLES`` at most.

    Every task counts all shingles of its texts and passes on those that it finds repeated.
    """
    def count(batches):
        for batch in batches:
            found = np.concatenate([np.zeros(0, np.uint64),
                                    *(x for _, x, _ in shingle_sets(batch.column(0)))])
            found.sort()
            first = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else found
            counts = np.diff(np.append(first, len(found))).astype(np.int64)
            kept = counts > 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[first.astype(np.int64)[kept]].view(np.int64)), pa.array(counts[kept])],
                ["shingle", "n"])

    counts = materialize(docs.select(text).mapInArrow(count, "shingle long, n long").groupBy("shingle")
                         .agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON_DOCUMENTS),
                         "common-shingles")
    sizes = (counts.groupBy(F.least("n", F.lit(1_000_000)).alias("n"))
             .agg(F.count(F.lit(1)).alias("shingles")).toPandas().sort_values("n", ascending=False))
    fits = sizes[sizes.shingles.cumsum() <= COMMON_SHINGLES]
    least = int(fits.n.min()) if len(fits) else 1 << 62
    rows = counts.where(F.col("n") >= least).toArrow()
    hashes = rows["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    levels = 1 + np.log2(rows["n"].to_numpy() / least).astype(np.int8)
    return CommonShingles(hashes[order], levels[order])


LEADING = "shingle long, doc long, size int, place int, spread int"
MEETINGS = "shingle long, a long, b long, size_a int, size_b int, place_a int, place_b int"


def set_names(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each set of shingles, by which documents with equal sets are one."""
    sizes = np.diff(bounds)
    total = sizes.astype(np.uint64)
    if len(found):
        total[sizes > 0] += np.add.reduceat(textscan.mix(found * textscan.GRAM_CODES[0]),
                                            bounds[:-1][sizes > 0])
    return textscan.mix(total).view(np.int64)


def _first_of_each(names: np.ndarray, seen: set) -> np.ndarray:
    """Marks names not ``seen`` before, and adds them. Forgets all when there are very many."""
    if len(seen) > SEEN_SETS:
        seen.clear()
    new = np.zeros(len(names), bool)
    for i, name in enumerate(names.tolist()):
        if name not in seen:
            seen.add(name)
            new[i] = True
    return new


def _meetings(rows: pa.Table) -> pa.RecordBatch:
    """Pairs of sets that share a rare shingle, and single rows of the shingles that more sets have."""
    shingle, doc, size, place, spread = (rows[c].to_numpy() for c in rows.column_names)
    new = np.ones(len(doc), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (doc[1:] != doc[:-1])
    shingle, doc, size, place, spread = (x[new] for x in (shingle, doc, size, place, spread))
    first = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
    crowd = np.diff(np.append(first, len(shingle)))
    many = (spread > 0) | (np.repeat(crowd, crowd) > FEW_SETS)
    left, right = [np.flatnonzero(many)], [np.flatnonzero(many)]
    for k in range(1, FEW_SETS):
        i = np.flatnonzero(~many[k:] & (shingle[k:] == shingle[:-k]))
        most = np.minimum(place[i], place[i + k]) + np.minimum(size[i] - place[i], size[i + k] - place[i + k])
        i = i[_possible(most, size[i], size[i + k])]
        left.append(i)
        right.append(i + k)
    left, right = np.concatenate(left), np.concatenate(right)
    alone = left == right
    return pa.RecordBatch.from_arrays(
        [pa.array(shingle[left]), pa.array(doc[left]), pa.array(doc[right], mask=alone),
         pa.array(size[left]), pa.array(size[right], mask=alone),
         pa.array(place[left]), pa.array(place[right], mask=alone)],
        ["shingle", "a", "b", "size_a", "size_b", "place_a", "place_b"])


def leading_columns(texts: DataFrame, common: CommonShingles) -> DataFrame:
    """The first block of the matrix: the leading quarter of each set's shingles, multiplied.

    ``texts`` has one column. A shingle that ``FEW_SETS`` sets or fewer share gives a row for each
    pair (a, b) of them that may be similar. A shingle of more sets gives a row for each, without
    ``b``; rows of a common shingle are dealt over ``SPREAD`` tasks.
    """
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def lead(batches):
        seen = set()
        for batch in batches:
            for _, found, bounds in shingle_sets(batch.column(0)):
                names, sizes = set_names(found, bounds), np.diff(bounds)
                fresh = _first_of_each(names, seen)
                level = shared.value.level(found)
                marked = np.concatenate([[0], np.cumsum(level > 0)])[bounds]
                for i in np.flatnonzero(fresh & (np.diff(marked) > 0)):
                    a, b = bounds[i], bounds[i + 1]
                    order = np.argsort(level[a:b], kind="stable")
                    found[a:b], level[a:b] = found[a:b][order], level[a:b][order]
                rows = textscan.row_of(bounds)
                place = np.arange(len(found)) - bounds[rows]
                front = np.flatnonzero((place <= sizes[rows] // 4) & fresh[rows])
                rows, place, level, found = rows[front], place[front], level[front], found[front]
                spread = np.where(level > 0, 1 + (names[rows] & (SPREAD - 1)), 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(names[rows]),
                     *(pa.array(x, pa.int32()) for x in (sizes[rows], place, spread))],
                    ["shingle", "doc", "size", "place", "spread"])

    def meet(batches):
        # Rows come in the order of their shingles. Those of the last rare one wait for the next batch.
        held = []
        for batch in chain(batches, [None]):
            parts = held if batch is None else [*held, batch]
            if not sum(map(len, parts)):
                continue
            rows = pa.Table.from_batches(parts)
            end = len(rows)
            if batch is not None and rows["spread"][-1].as_py() == 0:
                shingle = rows["shingle"].to_numpy()
                end = int(np.searchsorted(shingle, shingle[-1]))
            held = rows.slice(end).to_batches()
            if end:
                yield _meetings(rows.slice(0, end))

    return (texts.mapInArrow(lead, LEADING).repartition("shingle", "spread")
            .sortWithinPartitions("shingle", "doc").mapInArrow(meet, MEETINGS))


def _possible(overlap, size, other):
    """Whether an overlap can mean a similarity of 0.75: it must reach 3/7 of both sizes' sum."""
    return 7 * overlap >= 3 * (size + other)


def _rest(a: str, b: str):
    """Most shingles that two documents can share behind their places ``a`` and ``b``."""
    return F.least(F.col("size_a") - F.col(a) - 1, F.col("size_b") - F.col(b) - 1)


def _bounded(matches: DataFrame, ids: list[str], elsewhere: DataFrame | None = None) -> DataFrame:
    """Add up the overlap of each pair in the leading columns; keep pairs that can still pass.

    ``matches`` has a row (a, b, size_a, size_b, place_a, place_b, and the other ``ids``) for each
    shared column. As all documents have their shingles in one order, those that two documents
    share follow each other in both. The first one that is not seen here is thus behind the leading
    quarter of one document, and behind the last shared place of the other; so are all after it.
    ``elsewhere`` (doc, columns) counts leading columns of a document that ``matches`` leaves out.
    """
    behind = lambda x: F.col(f"size_{x}") - F.floor(F.col(f"size_{x}") / 4) - 1
    after = lambda x: F.col(f"size_{x}") - F.col(f"last_{x}") - 1
    unseen = F.greatest(F.least(behind("a"), after("b")), F.least(behind("b"), after("a")))
    pairs = (matches.groupBy("a", "b", "size_a", "size_b", *ids)
             .agg(F.count(F.lit(1)).alias("overlap"), F.max("place_a").alias("last_a"),
                  F.max("place_b").alias("last_b")))
    most = F.col("overlap") + unseen
    if elsewhere is not None:
        for x in "ab":
            pairs = pairs.join(elsewhere.select(F.col("doc").alias(x), F.col("columns").alias(f"more_{x}")),
                               x, "left")
        most += F.coalesce(F.least(*(F.coalesce(f"more_{x}", F.lit(0)) for x in "ab")), F.lit(0))
    return (pairs.where(_possible(most, F.col("size_a"), F.col("size_b")))
            .select("a", "b", *ids, _hope(most)))


def _hope(overlap: Column) -> Column:
    """The largest possible overlap as a share of both sizes: likely links have more."""
    return (overlap / (F.col("size_a") + F.col("size_b"))).alias("hope")


def _fits() -> Column:
    """Whether a shared column at ``place_a`` and ``place_b`` leaves room for enough overlap."""
    return _possible(F.least("place_a", "place_b") + 1 + _rest("place_a", "place_b"),
                     F.col("size_a"), F.col("size_b"))


def hub_pairs(columns: DataFrame) -> DataFrame:
    """For each document ``a`` the hub ``b`` with which it shares the most of these columns.

    A column's hub is the document that has it at the smallest place. Changed copies have rare
    shingles before it, so all columns of a group agree on the copy with the fewest changes, and what
    the others have beyond it is theirs alone. A hub that shares less than an eighth of the leading
    columns says little about a document, which then has none.
    """
    hubs = columns.groupBy("shingle").agg(F.min(F.struct("place", "doc", "size")).alias("hub"))
    matches = (columns.join(hubs, "shingle").where("doc <> hub.doc")
               .select(F.col("doc").alias("a"), F.col("hub.doc").alias("b"),
                       F.col("size").alias("size_a"), F.col("hub.size").alias("size_b"),
                       F.col("place").alias("place_a"), F.col("hub.place").alias("place_b")))
    return (matches.where(_fits()).groupBy("a", "b", "size_a").agg(F.count(F.lit(1)).alias("overlap"))
            .where("32 * overlap >= size_a").groupBy("a").agg(F.max(F.struct("overlap", (-F.col("b")).alias("b"))).alias("best"))
            .select("a", (-F.col("best.b")).alias("b")))


def _spanning(columns: DataFrame, by: list[str]) -> DataFrame:
    """The rows of ``columns`` whose group holds documents of several components."""
    several = (columns.groupBy(*by).agg(F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low < high").select(*by))
    return columns.join(several, by, "left_semi")


def _matches(columns: DataFrame, by: list[str], fits: Column) -> DataFrame:
    """Each shared column of two documents of different components that ``fits``."""
    side = lambda x: columns.select(*by, F.col("doc").alias(x), *(
        F.col(c).alias(f"{c}_{x}") for c in columns.columns if c not in (*by, "doc")))
    return side("a").join(side("b"), by).where((F.col("component_a") < F.col("component_b")) & fits)


def pairs_of_several_hubs(columns: DataFrame) -> DataFrame:
    """Pairs (a, b) of documents with different hubs that may be similar, as from ``_bounded``.

    All that two documents share is in or behind the first column that they share. So a pair needs
    a column with enough of both documents behind it; then their leading columns are compared.
    """
    sizes = F.col("size_a"), F.col("size_b")
    first = _possible(1 + _rest("place_a", "place_b"), *sizes)
    pairs = (_matches(columns, ["shingle"], first & (F.col("hub_a") != F.col("hub_b")))
             .select("a", "b", "component_a", "component_b", *sizes).distinct())
    leading = columns.groupBy("doc").agg(F.collect_list("shingle").alias("leading"))
    for x in "ab":
        pairs = pairs.join(leading.select(F.col("doc").alias(x), F.col("leading").alias(f"leading_{x}")), x)
    most = (F.size(F.array_intersect("leading_a", "leading_b"))
            + F.greatest(*(size - F.floor(size / 4) - 1 for size in sizes)))
    return pairs.where(_possible(most, *sizes)).select("a", "b", "component_a", "component_b", _hope(most))


def pairs_of_one_hub(columns: DataFrame) -> DataFrame:
    """Pairs (a, b) of documents with the same hub that may be similar, as from ``_bounded``.

    What two documents share lies in the hub, or else among the ``own`` shingles of both, which
    lead. So their overlap is at most the smaller overlap with the hub plus the own shingles that
    they share, and pairs without such a shingle need both to be close to the hub.
    """
    in_hub = F.least(F.col("size_a") - F.col("own_a"), F.col("size_b") - F.col("own_b"))
    sizes = F.col("size_a"), F.col("size_b")
    own = F.col("place_a") < F.col("own_a")
    # With more own shingles than fit into the leading quarter, some of them are not seen here.
    unseen = F.greatest(F.col("own_a") - F.floor(F.col("size_a") / 4) - 1,
                        F.col("own_b") - F.floor(F.col("size_b") / 4) - 1, F.lit(0))
    found = _matches(columns, ["hub", "shingle"], _fits()).where(own | _possible(in_hub + unseen, *sizes))
    most = in_hub + F.col("shared") + unseen
    return (found.groupBy("a", "b", "component_a", "component_b", "size_a", "size_b", "own_a", "own_b")
            .agg(F.sum(own.cast("int")).alias("shared")).where(_possible(most, *sizes))
            .select("a", "b", "component_a", "component_b", _hope(most)))


def membership(ids: DataFrame) -> np.ndarray:
    """A Bloom filter of the column ``id``: 2 ** FILTER_BITS bits, however many ids there are."""
    bit = F.explode(F.array(*(F.shiftrightunsigned(F.xxhash64("id", F.lit(k)), 64 - FILTER_BITS)
                              for k in range(2))))
    words = (ids.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow())
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out


def texts_of_sets(docs: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """One text (``doc``, ``text``) for each set of shingles in ``pairs``, and a few more.

    ``docs`` has (id, text) and ``sets`` the smallest ``id`` with each set ``doc``. A Bloom filter
    picks the texts where they are read, so that no others are moved.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    shared = docs.sparkSession.sparkContext.broadcast(membership(sets.join(wanted, "doc").select("id")))
    places = [F.shiftrightunsigned(F.xxhash64("id", F.lit(k)), 64 - FILTER_BITS) for k in range(2)]

    def pick(batches):
        seen = set()
        for batch in batches:
            near = np.ones(len(batch), bool)
            for k in (1, 2):
                at = batch.column(k).to_numpy().astype(np.int64)
                near &= (shared.value[at >> 6] >> (at & 63)) & 1 == 1
            texts = batch.column(0).filter(pa.array(near))
            names = np.concatenate([np.zeros(0, np.int64), *(
                set_names(found, bounds) for _, found, bounds in shingle_sets(texts))])
            new = pa.array(_first_of_each(names, seen))
            yield pa.RecordBatch.from_arrays([pa.array(names).filter(new), texts.filter(new)], ["doc", "text"])

    return (docs.select("text", *places).mapInArrow(pick, "doc long, text string")
            .groupBy("doc").agg(F.first("text").alias("text")))


def similar_pairs(docs: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with ``linked``, whether their similarity over all columns is 0.75 or more.

    Also returns the ``size`` of ``a``, how many of its shingles are its ``own`` and not in ``b``,
    and its ``leading`` shingles in an order that puts those first.
    """
    texts = texts_of_sets(docs, sets, pairs)

    def rows_of(column: pa.Array) -> list[np.ndarray]:
        return [found[a:b] for _, found, bounds in shingle_sets(column)
                for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def compare(batches):
        for batch in batches:
            for part in (batch.slice(i, PAIRS_AT_ONCE) for i in range(0, len(batch), PAIRS_AT_ONCE)):
                linked, sizes, own, leading = [], [], [], []
                for x, y in zip(rows_of(part["text_a"]), rows_of(part["text_b"]), strict=True):
                    shared = np.zeros(len(x), bool)
                    shared[np.intersect1d(x, y, assume_unique=True, return_indices=True)[1]] = True
                    linked.append(bool(_possible(int(shared.sum()), len(x), len(y))))
                    sizes.append(len(x))
                    own.append(len(x) - int(shared.sum()))
                    leading.append(np.concatenate([x[~shared], x[shared]])[:len(x) // 4 + 1])
                bounds = np.concatenate([[0], np.cumsum([len(x) for x in leading])])
                yield pa.RecordBatch.from_arrays(
                    [part["a"], part["b"], pa.array(linked, pa.bool_()), pa.array(sizes, pa.int32()),
                     pa.array(own, pa.int32()),
                     textscan.lists(np.concatenate(leading).view(np.int64), bounds, pa.int64())],
                    ["a", "b", "linked", "size", "own", "leading"])

    side = lambda x: texts.select(F.col("doc").alias(x), F.col("text").alias(f"text_{x}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(compare, "a long, b long, linked boolean, size int, own int, leading array<long>"))


def shingle_sets_of(docs: DataFrame) -> DataFrame:
    """``id``, number of distinct shingles ``n_shingles`` and set ``doc`` of every row of ``docs``."""
    def measure(column: pa.Array) -> list[pa.Array]:
        sizes, names = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for _, found, bounds in shingle_sets(column):
            sizes.append(np.diff(bounds))
            names.append(set_names(found, bounds))
        return [pa.array(np.concatenate(sizes)), pa.array(np.concatenate(names))]

    return textscan.map_text(docs, "text", ["id"], [T.StructField("n_shingles", T.LongType()),
                                                    T.StructField("doc", T.LongType())], measure)


def linked_sets(docs: DataFrame, sets: DataFrame, same: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every set of shingles that is linked with another one.

    ``docs`` has (id, text), ``sets`` the smallest ``id`` with each set ``doc``, and ``same`` holds
    links (a, b) that are known beforehand.
    """
    meetings = materialize(leading_columns(docs.select("text"), common_shingles(docs, "text")),
                           "leading-columns")
    columns = meetings.where("b is null").select("shingle", F.col("a").alias("doc"),
                                                 F.col("size_a").alias("size"), F.col("place_a").alias("place"))
    few = materialize(_bounded(meetings.where("b is not null"), [],
                               columns.groupBy("doc").agg(F.count(F.lit(1)).alias("columns"))), "few-pairs")
    with_hubs = materialize(hub_pairs(columns), "hub-pairs")
    compared = materialize(similar_pairs(docs, sets, with_hubs), "compared-pairs")
    links = compared.where("linked").select("a", "b").union(same)
    known = connected_components(links)
    hubs = compared.select(F.col("a").alias("doc"), F.col("b").alias("hub"))

    # Documents with the same hub, by what sets them apart from it.
    members = _spanning(component_of(compared.select(F.col("a").alias("doc"), F.col("b").alias("hub"), "size",
                                                     "own", "leading"), "doc", known, "component"), ["hub"])
    near = members.select("hub", "doc", "size", "component", "own",
                          F.posexplode("leading").alias("place", "shingle"))
    inside = pairs_of_one_hub(_spanning(near, ["hub", "shingle"]))
    # All others, by the leading columns that span several components.
    rest = materialize(_spanning(component_of(columns, "doc", known, "component"), ["shingle"])
                       .join(hubs, "doc", "left").withColumn("hub", F.coalesce("hub", "doc")), "columns-apart")
    across = pairs_of_several_hubs(rest)
    apart = component_of(component_of(few, "a", known, "of_a"), "b", known, "of_b").where("of_a <> of_b").select(
        "a", "b", F.least("of_a", "of_b").alias("component_a"), F.greatest("of_a", "of_b").alias("component_b"),
        "hope")
    pairs = materialize(inside.union(across).union(apart), "candidate-pairs")
    discard(meetings, few, with_hubs, compared, rest)
    # One link joins two components. So their likeliest pair is compared first, and the others
    # only if that leaves them apart.
    first = materialize(pairs.groupBy("component_a", "component_b")
                        .agg(F.max_by(F.struct("a", "b"), "hope").alias("pair")).select("pair.*"),
                        "likeliest-pairs")
    known = add_links(known, similar_pairs(docs, sets, first).where("linked").select("a", "b"))
    others = (component_of(component_of(pairs.select("a", "b").distinct().join(first, ["a", "b"], "left_anti"),
                                        "a", known, "of_a"), "b", known, "of_b")
              .where("of_a <> of_b").select("a", "b"))
    more = similar_pairs(docs, sets, materialize(others, "other-pairs"))
    return add_links(known, more.where("linked").select("a", "b"))


def similarity_components(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``node``, ``n_shingles`` and ``component`` of every row of ``docs``.

    Two documents are linked when they share at least three quarters of all distinct shingles
    that either has; a text of one to four words has one shingle, its words. The component is the
    smallest key reachable by links. Null and empty texts are linked with nothing, and so are
    null keys, whose component is null. Keys are integers; rows with equal keys count as one
    document with the links of all.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    rows = materialize(shingle_sets_of(docs), "shingle-sets")
    filled = rows.where("id is not null and n_shingles > 0")
    sets = materialize(filled.groupBy("doc").agg(F.min("id").alias("id")), "sets")
    twice = (filled.groupBy("id").agg(F.min("doc").alias("b"), F.max("doc").alias("last"))
             .where("b < last").select("id", "b"))
    same = filled.join(twice, "id").select(F.col("doc").alias("a"), "b").distinct()
    known = linked_sets(docs.where("id is not null and text is not null"), sets, same)
    least = sets.join(known, F.col("doc") == F.col("node")).groupBy("component").agg(F.min("id").alias("least"))
    groups = (component_of(sets, "doc", known, "component").join(least, "component", "left")
              .select("doc", F.coalesce("least", "id").alias("least")))
    # A row without shingles belongs to the group of other rows with its key, if there are any.
    empty = rows.where("id is null or n_shingles = 0").select(F.col("id").alias("node"), "n_shingles")
    of_key = filled.join(groups, "doc").select(F.col("id").alias("node"), "n_shingles", F.col("least").alias("component"))
    return of_key.union(component_of(empty, "node", of_key.join(empty.select("node").distinct(), "node", "left_semi")
                                     .groupBy("node").agg(F.min("component").alias("component")), "component"))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs``, all columns, without the near copies of a document with a smaller key.

    Of several rows with the kept key all stay.
    """
    extra = similarity_components(docs, key, text).where("node <> component").select(
        F.col("node").alias(f"{key}__copy")).distinct()
    return docs.join(extra.hint("shuffle_hash"), F.col(key) == F.col(f"{key}__copy"), "left_anti")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return similarity_components(spark.read.parquet(table_path(base_dir, "documents"))).select(
        F.col("node").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
