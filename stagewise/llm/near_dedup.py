"""Near-duplicate documents, found by the order of their rarest-hashed shingles."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.llm.arrays import BASE, Texts, chunks, mixed, windows
from stagewise.llm.numbering import few
from stagewise.operators.graph import link_components

LAST = np.uint64((1 << 64) - 1)
SLOTS = 1 << 20
PARITIES = 16


def shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, each labelled with its occurrence in its text, and their text.

    A text with fewer words has one shingle, of all its words; one without words has none.
    """
    start, end, first = texts.words()
    words = texts.hashes(start, end)
    _, owner, found = windows(words, first, size)
    few = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < size))
    if len(few):
        short = [mixed(np.array([sum((i + 1) * int(w) for i, w in enumerate(words[first[t] : first[t + 1]])) % (1 << 64)],
                                np.uint64))[0] for t in few]
        owner, found = np.concatenate([owner, few]), np.concatenate([found, np.array(short, np.uint64)])
        order = np.argsort(owner, kind="stable")
        owner, found = owner[order], found[order]
    own = found ^ mixed(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(own, kind="stable")
    fresh = np.concatenate([[True], own[order][1:] != own[order][:-1]])[: len(order)]
    place = np.arange(len(order))
    times = np.empty(len(order), np.uint64)
    times[order] = place - np.maximum.accumulate(np.where(fresh, place, 0))
    return mixed(found + times * np.uint64(BASE)), owner


def order_sketches(texts: Texts, size: int, sketches: int, least: int) -> np.ndarray:
    """For each text and hash function, the hash of the `least` lowest shingles in text order; 0 without words."""
    labels, owner = shingles(texts, size)
    out = np.zeros((len(texts.at) - 1, sketches), np.uint64)
    if not len(labels):
        return out
    begin = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
    count = np.diff(np.append(begin, len(owner)))
    named = np.append(labels, np.uint64(0))
    for sketch in range(sketches):
        draws = np.minimum(mixed(labels ^ np.uint64(BASE * (sketch + 1) % (1 << 64))), LAST - np.uint64(1))
        places = np.full((least, len(begin)), len(labels))
        for i in range(least):
            low = np.minimum.reduceat(draws, begin)
            hit = np.flatnonzero((draws == np.repeat(low, count)) & (draws != LAST))
            places[i, np.searchsorted(begin, hit, "right") - 1] = hit
            draws[hit] = LAST
        key = np.full(len(begin), sketch + 1, np.uint64)
        for row in np.sort(places, axis=0):
            key = mixed(key * np.uint64(BASE) + named[row])
        out[owner[begin], sketch] = key
    return out


def alignment(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shared shingles that keep their order, over all shingles of both.

    Pairs further off the diagonal than two texts of similarity `least` can
    differ are outside the band. Labelled shingles are distinct, so the longest
    common subsequence is the longest rising run of partner places.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    order = np.argsort(i)
    i, j = i[order], j[order]
    j = j[np.abs(i - j) <= (len(a) + len(b)) * (1 - least) / (1 + least) + 1]
    if len(j) and not (np.diff(j) > 0).all():
        tails: list[int] = []
        for place in j.tolist():
            at = bisect_left(tails, place)
            tails[at : at + 1] = [place]
        shared = len(tails)
    else:
        shared = len(j)
    return shared / (len(a) + len(b) - shared)


def shingle_counts(texts: DataFrame, size: int) -> np.ndarray:
    """How often shingles occur in the column `_text`, by the remainder of their hash: SLOTS numbers for any input."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for _, _, part in chunks(batch.column(0)):
                seen += np.bincount((shingles(part, size)[0] % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        slots = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(seen[slots])], ["slot", "n"])

    found = texts.select("_text").mapInArrow(tally, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.int32)
    counts[found["slot"].to_numpy()] = np.minimum(found["n"].to_numpy(), np.iinfo(np.int32).max)
    return counts


def rarest_shingles(texts: Texts, size: int, least: float, counts: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each text its number of shingles, how many of its rarest a longer text must meet, those a shorter one must, and parities.

    Two texts of similarity `least` share so many shingles that one of the
    shorter text's first `own` is among the longer text's. The parities tell for
    each of 64 * PARITIES ranges of hashes whether the text has an odd number of
    shingles there: two texts differ in at least as many shingles as parities.
    """
    labels, owner = shingles(texts, size)
    labels = labels[np.lexsort((labels, counts[(labels % np.uint64(SLOTS)).astype(np.int64)], owner))]
    ends = np.searchsorted(owner, np.arange(len(texts.at)))
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        n = end - start
        own, most = (n - int(np.ceil(n * part - 1e-6)) + 1 for part in (2 * least / (1 + least), least))
        ranges = (labels[start:end] >> np.uint64(32)) % np.uint64(64 * PARITIES)
        odd = np.bincount(ranges.astype(np.int64), minlength=64 * PARITIES) % 2
        yield n, min(n, own), labels[start : start + min(n, most)], np.packbits(odd.astype(np.uint8)).view(np.int64)


def rare_pairs(texts: DataFrame, classes: DataFrame, size: int, least: float) -> DataFrame:
    """All pairs (a, b) of texts in different classes that can have a similarity of `least`.

    `texts` has blob and _text, `classes` has node and component. Texts meet at
    the rarest shingle they share: all others they share come later in both, so
    enough must be left there. Shingles at which texts of only one class can
    still meet are left out before, and texts whose parities differ too often
    are no pair.
    """
    counts = shingle_counts(texts, size)

    def rarest(column: pa.Array) -> pa.Array:
        rows = [row for _, _, part in chunks(column) for row in rarest_shingles(part, size, least, counts)]
        return pa.StructArray.from_arrays(
            [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.int32()),
             pa.array([r[2].view(np.int64) for r in rows], pa.list_(pa.int64())),
             pa.array([r[3] for r in rows], pa.list_(pa.int64()))], ["n", "own", "keys", "odd"])

    def left(n: str, at: str, other: Column) -> Column:
        return F.col(n) - F.col(at) >= least / (1 + least) * (F.col(n) + other) - 1e-6

    told = texts.select("blob", F.arrow_udf(rarest, "struct<n:int,own:int,keys:array<bigint>,odd:array<bigint>>")("_text").alias("r"))
    told = told.dropDuplicates(["blob"]).join(classes.withColumnRenamed("node", "blob"), "blob", "left").select(
        "blob", F.coalesce("component", "blob").alias("c"), "r.*").checkpoint()
    spread = told.select("blob", "c", "n", "own", F.posexplode("keys").alias("at", "k"))
    several = [F.min("c").alias("least"), F.max("c").alias("most")]
    met = spread.groupBy("k").agg(*several, F.min(F.when(F.col("at") < F.col("own"), F.col("n"))).alias("shortest"))
    fit = spread.join(met.where("least < most and shortest is not null").select("k", "shortest"), "k").where(
        left("n", "at", F.greatest("shortest", least * F.col("n")))).drop("shortest").checkpoint()
    open_keys = fit.join(fit.groupBy("k").agg(*several).where("least < most").select("k"), "k").join(
        told.select("blob", "odd"), "blob").checkpoint()
    shorter = open_keys.where("at < own").select("k", *(F.col(c).alias(f"_{c}") for c in ("blob", "c", "n", "at", "odd")))
    apart = sum((F.bit_count(F.col("odd")[i].bitwiseXOR(F.col("_odd")[i])) for i in range(PARITIES)), F.lit(0))
    return shorter.join(open_keys, "k").where(
        (F.col("_c") != F.col("c")) & (F.col("_n") >= least * F.col("n") - 1e-6)
        & (F.struct("_n", "_blob") < F.struct("n", "blob")) & left("n", "at", F.col("_n")) & left("_n", "_at", F.col("n"))
        & (apart <= (1 - least) / (1 + least) * (F.col("n") + F.col("_n")) + 1e-6)).select(
        F.least("_blob", "blob").alias("a"), F.greatest("_blob", "blob").alias("b")).distinct()


def near_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, least: float = 0.8,
                 sketches: int = 16, lowest: int = 3, crowd: int = 12, small: int = 500_000) -> DataFrame:
    """One row per document: key, `blob` (digest of its text), `component` and `class_id`, the least key of its class.

    Classes are the connected components of pairs with a similarity of `least`;
    equal texts always share one. Texts with an equal sketch are compared: all
    with each other where at most `crowd` share it. Of more, each first meets the
    one that shares most sketches and one drawn by hash, which joins the copies of
    one text without comparing them in pairs; then those still in different
    classes meet wherever their rarest shingles allow the similarity. A null text
    counts as empty.
    """
    def sketch(column: pa.Array) -> pa.Array:
        keys = np.concatenate([order_sketches(t, size, sketches, lowest) for _, _, t in chunks(column)] or [np.zeros((0, sketches))])
        return pa.FixedSizeListArray.from_arrays(pa.array(keys.astype(np.uint64).view(np.int64).ravel()), sketches).cast(
            pa.list_(pa.int64()))

    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        def each(column: pa.Array):
            for first, last, texts in chunks(column):
                labels, owner = shingles(texts, size)
                yield from np.split(labels, np.searchsorted(owner, np.arange(1, last - first)))
        return pa.array([alignment(x, y, least) for x, y in zip(each(a), each(b), strict=True)], pa.float64())

    whole = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("_text")).withColumn(
        "blob", F.unhex(F.md5("_text")))

    def texts_of(blobs: DataFrame) -> DataFrame:
        return whole.select("blob", "_text").join(few(blobs.distinct().checkpoint(), small), "blob", "left_semi")

    def alike(pairs: DataFrame) -> DataFrame:
        texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("blob"))).dropDuplicates(["blob"])
        both = pairs.join(texts.toDF("a", "_a"), "a").join(texts.toDF("b", "_b"), "b")
        return both.where(F.arrow_udf(similar, "double")("_a", "_b") >= least).select("a", "b").checkpoint()

    rows = whole.select("key", "blob", F.arrow_udf(sketch, "array<bigint>")("_text").alias("keys")).checkpoint()
    spread = rows.dropDuplicates(["blob"]).select("blob", F.explode("keys").alias("k")).where("k != 0")
    shared = spread.join(spread.groupBy("k").count().where("count > 1"), "k").checkpoint()
    crowded, rest = shared.where(F.col("count") > crowd), shared.where(F.col("count") <= crowd)
    weight = shared.groupBy("blob").agg(F.sum("count").alias("weight"))
    centres = crowded.join(weight, "blob").groupBy("k").agg(
        F.max(F.struct("weight", "blob"))["blob"].alias("most"),
        F.min(F.struct(F.xxhash64("blob", "k").alias("draw"), F.col("blob")))["blob"].alias("drawn")).checkpoint()
    led = crowded.join(centres, "k").select("blob", F.explode(F.array("most", "drawn")).alias("other"))
    met = rest.join(rest.select("k", F.col("blob").alias("other")), "k").where("blob < other").select("blob", "other")
    links = alike(led.where("blob != other").union(met).select(
        F.least("blob", "other").alias("a"), F.greatest("blob", "other").alias("b")).distinct().checkpoint())
    found = link_components(links).checkpoint()
    if not crowded.isEmpty():
        more = alike(rare_pairs(texts_of(crowded.select("blob")), found, size, least).checkpoint())
        found = link_components(links.union(more)) if not more.isEmpty() else found
    found = found.withColumnRenamed("node", "blob")
    classed = rows.select("key", "blob").join(found, "blob", "left").withColumn(
        "component", F.coalesce("component", "blob")).checkpoint()
    ids = classed.groupBy("component").agg(F.min("key").alias("class_id"), F.count("*").alias("class_size")).checkpoint()
    return classed.join(ids, "component").select(F.col("key").alias(key), "blob", "component", "class_id", "class_size")


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", small: int = 500_000) -> DataFrame:
    """The documents with one of each class of near duplicates: the one with the least key, of equal rows any."""
    classes = near_classes(docs, key, text).where("class_size > 1").checkpoint()
    stays = classes.groupBy("component").agg(F.min(F.struct(F.col(key).alias("key"), F.col("blob"))).alias("stays"))
    marked = classes.select(F.col("blob").alias("_blob"), "component").distinct().join(stays, "component").select("_blob", "stays")
    marked = marked.checkpoint()
    marked = few(marked, small)
    own = docs.withColumn("_own", F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")))))
    joined = own.join(marked, F.col("_own") == F.col("_blob"), "left")
    alone = joined.where(F.col("stays").isNull()).select(*docs.columns)
    chosen = joined.where((F.col("stays.blob") == F.col("_own")) & F.col("stays.key").eqNullSafe(F.col(key)))
    return alone.unionByName(chosen.dropDuplicates(["_own"]).select(*docs.columns))
