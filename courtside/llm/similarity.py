"""Near-duplicate documents: an exact Jaccard join of word n-grams by vertical partitioning.

The global order of n-grams (by hash) is cut into fragments. Each fragment
counts its own part of the overlap of a pair, and the parts are summed per
pair. Pairs are never listed for a whole group: a document is compared with
one partner per shared rare n-gram first, and only documents that are still
in different components are compared further.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm import buffers
from courtside.llm.graph import components
from courtside.session import cut_lineage

WORDS = 5
PERCENT = 80
FRAGMENT_BITS = 1
"""Leading bits of an n-gram's hash that name its fragment."""
FILTER_BITS = 1 << 24
"""Size of the filter that tells tasks which documents to read again. When it fills up they read more, never fewer."""
PARTNERS = 2
"""Documents that each n-gram offers as partners before the pairs still in different components are compared."""
ZONE = 0.3
"""Share of the hash range that decides which documents can have no partner; above 1 - PERCENT / 100."""


def _sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes, ascending within each document, and the offsets between documents."""
    starts, ends, owner = buffers.words(data, offsets)
    hashed = buffers.Hasher(data, fold_case=True)(starts, ends)
    docs = len(offsets) - 1
    first = np.searchsorted(owner, np.arange(docs + 1))
    count = np.diff(first)
    whole = owner[: max(0, len(owner) - width + 1)] == owner[width - 1 :]
    grams, holder = buffers.windows(hashed, width)[whole], owner[: len(whole)][whole]
    extra, extra_holder = [grams], [holder]
    for n in range(1, width):
        short = np.flatnonzero(count == n)
        total = np.full(len(short), n, np.uint64)
        for k in range(n):
            total = buffers.mix(total + hashed[first[short] + k])
        extra.append(total)
        extra_holder.append(short)
    grams, holder = np.concatenate(extra), np.concatenate(extra_holder)
    order = np.argsort(holder, kind="stable")
    grams, holder = grams[order], holder[order]
    cuts = np.searchsorted(holder, np.arange(docs + 1))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        grams[a:b].sort()
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (holder[1:] != holder[:-1])
    return grams[new], np.searchsorted(holder[new], np.arange(docs + 1))


def _batches(batches: Iterator[pa.RecordBatch], width: int):
    for batch in batches:
        for row, end, data, offsets in buffers.pieces(batch.column(1)):
            grams, cuts = _sets(data, offsets, width)
            yield batch.column(0).slice(row, end - row), grams, cuts


def _sizes(batches, width):
    for ids, _, cuts in _batches(batches, width):
        yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(cuts))], ["id", "n"])


def _zone(batches, width):
    """N-grams whose hash lies in the zone, so a shared one is seen from both sides, and a row with each set's size."""
    for ids, grams, cuts in _batches(batches, width):
        keep = np.flatnonzero(grams < np.uint64(int(ZONE * 2**64)))
        owner = np.searchsorted(cuts, keep, side="right") - 1
        own = buffers.mix(np.asarray(ids).astype(np.int64).view(np.uint64)) | np.uint64(1 << 63)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[(grams[keep] >> np.uint64(16)).view(np.int64), own.view(np.int64)]),
             pa.concat_arrays([ids.take(pa.array(owner)), ids]),
             pa.array(np.r_[np.zeros(len(keep), np.int32), np.diff(cuts).astype(np.int32)])], ["gram", "id", "n"])


def _classes(batches, width):
    """A digest of each document's set; equal sets have equal digests."""
    for ids, grams, cuts in _batches(batches, width):
        digests = [hashlib.blake2b(grams[a:b].tobytes(), digest_size=16).digest()
                   for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([ids, pa.array(digests, pa.binary())], ["id", "same"]).filter(pa.array(np.diff(cuts) > 0))


def _grams(batches, width):
    for ids, grams, cuts in _batches(batches, width):
        owner = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
        yield pa.RecordBatch.from_arrays(
            [pa.array(grams.view(np.int64)), ids.take(pa.array(owner)), pa.array(np.diff(cuts)[owner].astype(np.int32))], ["gram", "id", "n"])


def _slot(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def _among(docs: DataFrame, ids: DataFrame, read, width: int, schema: str) -> DataFrame:
    """``read`` applied to the documents in ``ids``, and to a few others that share a bit of the filter with them."""
    words = ids.select(_slot("id").alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def some() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                slot = np.asarray(batch.column(2))
                yield batch.filter(pa.array(shared.value[slot >> 6] >> (slot & 63) & 1 == 1))
        return read(some(), width)

    return docs.withColumn("slot", _slot("id")).mapInArrow(chosen, schema)


def _linked(pairs: DataFrame, ordered: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose n-gram sets are similar enough: partial overlaps summed over fragments."""
    cut = ordered.select("id", "n", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit((1 << FRAGMENT_BITS) - 1)),
        lambda f: F.filter("grams", lambda g: F.shiftrightunsigned(g, 64 - FRAGMENT_BITS).cast("int") == f))).alias("fragment", "grams"))
    left = cut.select(F.col("id").alias("a"), F.col("n").alias("n_a"), "fragment", F.col("grams").alias("grams_a"))
    right = cut.select(F.col("id").alias("b"), F.col("n").alias("n_b"), "fragment", F.col("grams").alias("grams_b"))
    parts = pairs.join(left, "a").join(right, ["b", "fragment"])
    shared = parts.groupBy("a", "b", "n_a", "n_b").agg(
        F.sum(F.size(F.array_intersect("grams_a", "grams_b"))).alias("shared"))
    return shared.where(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b")


def _band(size: str) -> Column:
    return F.floor(F.log(size) / F.log(F.lit(1.25)))


def _with_reach(placed: DataFrame, percent: int) -> DataFrame:
    """Adds ``reach``, the size of the largest set that can still link by an n-gram at this place.

    From an n-gram at ``place`` on, sets of n and m can share n - place + 1 at most, and need percent / (100 + percent) of n + m.
    """
    reach = F.floor((F.col("n") - F.col("place") + 1) * (100 + percent) / percent + 1e-9) - F.col("n")
    return placed.withColumn("reach", reach)


def _reachable(small: DataFrame, large: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components that share an n-gram, are near enough in size and within each other's reach.

    The smaller set must reach its own size at least. Pages with one template and too much text of their own
    don't, so they are dropped before the join, and are never paired with each other.
    """
    near = small.where("reach >= n").withColumn("band", F.explode(F.sequence(_band("n"), _band("reach"))))
    other = large.select("gram", _band("n").alias("band"), *(F.col(c).alias(f"{c}_2") for c in ("id", "n", "reach", "component")))
    return near.join(other, ["gram", "band"]).where(
        (F.col("component") != F.col("component_2")) & F.col("n_2").between(F.col("n"), F.col("reach")) & (F.col("n") <= F.col("reach_2"))
    ).select(F.least("id", "id_2").alias("a"), F.greatest("id", "id_2").alias("b"))


def _as_links(components_: DataFrame) -> DataFrame:
    return components_.select(F.col("node").alias("a"), F.col("component").alias("b"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      width: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(id, n_shingles, component_id) of every document.

    Words are runs other than ASCII white space, A-Z lower-cased; a document's
    set holds its distinct ``width``-word n-grams, or all its words as one when
    it has fewer. Two documents link when 100 * |intersection| >= percent *
    |union|, and a component is named by its smallest id. Documents without
    words (or a null text) are alone; a null id gets a null component. Ids are
    expected to be unique; rows that share one get the same component.

    A document more than ``100 - percent`` per cent of whose n-grams occur
    nowhere else can't link with anything; that is settled first on the part
    of the order that ``ZONE`` names, and only the others' sets are compared.
    Equal sets are compared once.
    """
    base = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    known = base.where("id is not null")
    zone = known.mapInArrow(partial(_zone, width=width), "gram long, id long, n int")
    able = (
        zone.groupBy("gram").agg(F.count(F.lit(1)).alias("docs"), F.max("id").alias("id"), F.max("n").alias("n"))
        .where("docs = 1 or gram < 0")  # below zero are the rows with a set's size: more than one if rows share an id
        .groupBy("id").agg(F.sum("n").alias("n"), F.count_if(F.col("n") == 0).alias("alone"), F.max("docs").alias("rows"))
        .where((F.col("n") == 0) | (F.col("rows") > 1) | (100 * F.col("alone") <= (100 - percent) * F.col("n")))
    )
    members = cut_lineage(_among(known, able, _classes, width, "id long, same binary"))
    classes = members.groupBy("same").agg(F.min("id").alias("first"))
    grams = _among(known, classes.select(F.col("first").alias("id")), _grams, width, "gram long, id long, n int")

    # The global order has rare n-grams first. Those of a single document can't overlap and are only counted.
    common = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1")
    least = F.ceil(F.col("n") * percent / 100).cast("int")
    ordered = cut_lineage(
        grams.join(common, "gram").groupBy("id").agg(
            F.max("n").alias("n"), F.array_sort(F.collect_set(F.struct("docs", "gram"))).alias("grams"))
        .where(F.size("grams") >= least).select("id", "n", F.transform("grams", lambda g: g["gram"]).alias("grams"))
    )
    # Partners must share an n-gram among the first n - least + 1 of both.
    before = F.col("n") - F.size("grams")
    prefix = cut_lineage(
        ordered.select("id", "n", before.alias("before"), F.posexplode(F.slice("grams", 1, F.size("grams") - least + 1)).alias("place", "gram"))
        .select("gram", "id", "n", "before", (F.col("before") + F.col("place") + 1).alias("place")))
    close = 100 * F.least("n", "n_2") >= percent * F.greatest("n", "n_2")

    # A few partners for each rare n-gram of a document: the one with the fewest n-grams of its own, which
    # edited copies are closest to, and some by hash. They join most of a group at a cost linear in its size.
    lucks = [F.struct(F.col("before") / F.col("n"), F.xxhash64("id"))] + [F.struct(F.xxhash64(F.lit(k), "id")) for k in range(1, PARTNERS)]
    hubs = prefix.groupBy("gram").agg(F.array_distinct(F.array(*(F.min_by(F.struct("id", "n"), luck) for luck in lucks))).alias("hubs"))
    pairs = (
        prefix.join(hubs, "gram").select("id", "n", F.explode("hubs").alias("hub"))
        .select("id", "n", F.col("hub.id").alias("id_2"), F.col("hub.n").alias("n_2")).where((F.col("id") != F.col("id_2")) & close)
        .select(F.least("id", "id_2").alias("a"), F.greatest("id", "id_2").alias("b")).distinct())
    found = components(_linked(pairs, ordered, percent))
    labelled = cut_lineage(
        prefix.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id")))

    # What is left: pairs from different components, each with one side outside the n-gram's main component.
    main = (
        labelled.groupBy("gram", "component").count().groupBy("gram")
        .agg(F.max_by("component", "count").alias("main"), F.count(F.lit(1)).alias("parts")).where("parts > 1").drop("parts")
    )
    split = cut_lineage(_with_reach(labelled.join(main, "gram"), percent))
    outside = F.col("component") != F.col("main")
    rest = _reachable(split.where(outside), split).unionByName(_reachable(split, split.where(outside))).distinct()
    more = _linked(rest, ordered, percent)
    final = components(_as_links(found).unionByName(more))

    placed = (
        members.join(classes, "same")
        .join(final.withColumnRenamed("node", "first"), "first", "left")
        .groupBy("id").agg(F.min(F.coalesce("component", "first")).alias("component"))
    )
    sizes = base.mapInArrow(partial(_sizes, width=width), "id long, n long")
    return sizes.join(placed, "id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
