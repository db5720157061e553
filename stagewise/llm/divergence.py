"""How far the sources of a language differ in their words, from exact joint tables of word counts."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE, PRIOR = 1_000_000_000, 5
# A-Z to lower case; a-z and bytes over 127 stay; all else is white space.
LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def count_terms(docs: DataFrame, most: int = 500_000) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents of each term, added up per batch of documents.

    A term is a run of letters A-Z and characters beyond ASCII. Counts are handed
    on whenever `most` different ones are held.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, found = 0, defaultdict(lambda: (Counter(), Counter()))
            for lang, source, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                n, within = found[lang, source]
                words = text.translate(LETTERS).split()
                held -= len(n)
                n.update(words)
                within.update(set(words))
                held += len(n)
                if held > most:
                    yield from counted(found)
                    found.clear()
                    held = 0
            yield from counted(found)

    def counted(found: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, within) in found.items():
            terms = pa.array(list(n), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()), terms,
                 pa.array(n.values(), pa.int64()), pa.array([within[t] for t in n], pa.int64())],
                ["lang", "source", "term", "n", "docs"])

    filled = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]
    texts = docs.select(*filled, F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    rows = texts.mapInArrow(run, "lang string, source string, term string, n bigint, docs bigint")
    return rows.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def price(count: Column, total: Column, terms: Column) -> Column:
    """A count's smoothed share of the total in billionths, rounded down, plus one."""
    return F.call_function("div", F.lit(SCALE).cast("decimal(20,0)") * (count + PRIOR).cast("decimal(18,0)"),
                           (total + PRIOR * terms).cast("decimal(20,0)")) + 1


def indicators(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One column for each (group, level) that says which terms are at it, the levels, and each group's first column."""
    levels, places, first = [], [], 0
    starts = np.zeros(prices.shape[1], np.int64)
    for group, column in enumerate(prices.T):
        level, place = np.unique(column, return_inverse=True)
        levels.append(level)
        places.append(place + first)
        starts[group] = first
        first += len(level)
    marks = np.zeros((len(prices), first), np.float32)
    marks[np.arange(len(prices))[:, None], np.stack(places, 1)] = 1
    return marks, np.concatenate(levels), starts


def distances(prices: np.ndarray, rows: int = 512, columns: int = 16) -> np.ndarray:
    """Sum over the terms (rows) of the difference in price, for every pair of groups (columns).

    The indicator columns of two sets of groups, multiplied block by block, give
    the joint table of every pair: how many terms are at one level in one group
    and at another in the other. Each cell costs the difference of its levels.
    Terms that are alike in frequency share a block, so that it has few levels.
    """
    n = prices.shape[1]
    out = np.zeros((n, n), np.int64)
    for at in range(0, len(prices), rows):
        sets = [indicators(prices[at : at + rows, g : g + columns]) for g in range(0, n, columns)]
        for i, (left, a, a_starts) in enumerate(sets):
            for j, (right, b, b_starts) in enumerate(sets[: i + 1]):
                tables = (left.T @ right).astype(np.int64) * np.abs(a[:, None] - b)  # counts up to `rows` are exact
                cost = np.add.reduceat(np.add.reduceat(tables, a_starts, 0), b_starts, 1)
                here, there = slice(i * columns, i * columns + len(a_starts)), slice(j * columns, j * columns + len(b_starts))
                out[here, there] += cost
                if i != j:
                    out[there, here] += cost.T
    return out


def _pair_costs(key: tuple, groups: pd.DataFrame, terms: pd.DataFrame) -> pd.DataFrame:
    groups = groups.sort_values("source", ignore_index=True)
    names = groups["source"].to_numpy(object)
    rows, found = pd.factorize(terms["term"])
    prices = np.tile(groups["none"].to_numpy(np.int64), (len(found), 1))
    prices[rows, pd.Index(names).get_indexer(terms["source"])] = terms["p"].to_numpy(np.int64)
    total = np.zeros(len(found), np.int64)
    total[rows] = terms["lang_n"]
    cost = distances(prices[np.argsort(total)])
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": key[0], "source": names[one], "item": names[other], "value": cost[one, other]})


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50, part_terms: int = 2048) -> DataFrame:
    """Per language and source: its distance from every other source, and the terms it uses more than the language does.

    A language's terms are those in at least `least_docs` of its documents. Part
    `pair` has every other source of the language with the summed difference in
    price (`price`) over all its terms; part `term` has the `top` terms that cost
    more in the source than in the whole language. Null text, language and source
    count as empty; a source without terms is compared as well; other columns are
    ignored. Terms are dealt to parts of about `part_terms`, whatever the number
    of documents, and every part adds to the distances.
    """
    of_term = Window.partitionBy("lang", "term")
    terms = count_terms(docs).withColumns({
        "lang_n": F.sum("n").over(of_term), "lang_docs": F.sum("docs").over(of_term),
        "first": (F.row_number().over(of_term.orderBy("source")) == 1).cast("bigint")}).where(
        F.col("lang_docs") >= least_docs).drop("docs", "lang_docs").checkpoint()
    filled = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]
    langs = terms.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.sum("first").alias("v"))
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("bigint")
    groups = docs.select(*filled).distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").select(
        "lang", "source", *[F.coalesce(F.col(c), zero).alias(c) for c in ("total", "lang_total", "v")]).checkpoint()
    parts = F.greatest(F.ceil(F.col("v") / part_terms), F.lit(1))
    priced = terms.join(groups, ["lang", "source"]).withColumns({
        "p": price(F.col("n"), F.col("total"), F.col("v")), "q": price(F.col("lang_n"), F.col("lang_total"), F.col("v")),
        "deal": F.pmod(F.xxhash64("term"), parts)})
    copied = groups.select("lang", "source", F.when(F.col("v") > 0, price(zero, F.col("total"), F.col("v"))).otherwise(1)
                           .alias("none"), F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)).alias("deal"))
    costs = copied.groupBy("lang", "deal").cogroup(
        priced.select("lang", "deal", "source", "term", "p", "lang_n").groupBy("lang", "deal")).applyInPandas(
        _pair_costs, "lang string, source string, item string, value bigint")
    pairs = costs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    more = priced.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [rows.withColumns({"part": F.lit(part), "rank": F.row_number().over(by_value)})
              for part, rows in (("pair", pairs), ("term", more))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top)).select(
        "lang", "source", "part", "item", "value", "rank")
