"""Rules on documents and on the hosts they come from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.llm.arrays import Texts, chunks, mixed, windows
from stagewise.llm.numbering import few

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW = 8


def _repeats(owner: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by text and hash, and whether each item there equals the one before it."""
    own = found ^ mixed(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(own, kind="stable")
    return order, np.concatenate([[False], own[order][1:] == own[order][:-1]])[: len(order)]


def text_counts(texts: Texts) -> list[np.ndarray]:
    """The COUNTS of each text. Lines and windows are compared by 64-bit hashes."""
    start, end, first = texts.words()
    n_words = np.diff(first)
    letters = texts.total((texts.data & 0xC0 != 0x80) & ~np.isin(texts.data, [9, 10, 11, 12, 13, 32]))
    lines = texts.lines()
    spoken = np.searchsorted(start, lines[1]) > np.searchsorted(start, lines[0])
    line_start, line_end, owner = (x[spoken] for x in lines)
    order, again = _repeats(owner, texts.hashes(line_start, line_end))
    dup_lines = np.bincount(owner[order][again], minlength=len(n_words))
    place, owner, found = windows(texts.hashes(start, end), first, WINDOW)
    order, again = _repeats(owner, found)
    either = again | np.concatenate([again[1:], [False]])[: len(again)]
    marks = np.zeros(len(start) + WINDOW + 1, np.int64)
    marks[place[order][either]] += 1
    marks[WINDOW:] -= marks[:-WINDOW].copy()
    inside = np.concatenate([[0], np.cumsum(np.cumsum(marks)[: len(start)] > 0)])
    return [n_words, letters, texts.total(SYMBOLS[texts.data]), dup_lines, inside[first[1:]] - inside[first[:-1]]]


def counted(text: pa.Array) -> pa.Array:
    parts = [text_counts(texts) for _, _, texts in chunks(text)]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([p[i] for p in parts] or [np.zeros(0)]).astype(np.int64)) for i in range(len(COUNTS))],
        list(COUNTS))


def with_rules(docs: DataFrame, text: str = "text", into: str = "_rules") -> DataFrame:
    """Adds a struct: the COUNTS, base_failed, and failed (a base rule or one on signs, word length or repeated lines)."""
    c = F.col("_counts")
    base = (c["n_words"] < 20) | (100 * c["n_repeat_words"] > 30 * c["n_words"])
    more = ((10 * c["n_symbols"] > c["n_words"]) | (c["word_chars"] > 12 * c["n_words"])
            | (c["word_chars"] < 2 * c["n_words"]) | (c["n_dup_lines"] > 10))
    count = F.arrow_udf(counted, "struct<" + ",".join(f"{n}:bigint" for n in COUNTS) + ">")
    return docs.withColumn("_counts", count(F.col(text))).withColumn(into, F.struct(
        *[c[n].alias(n) for n in COUNTS], base.alias("base_failed"), (base | more).alias("failed"))).drop("_counts")


def host_verdicts(ruled: DataFrame, host: str = "source", most: float = 0.6) -> DataFrame:
    """Each host's shrunk share of failing documents, and whether it is over `most`.

    The prior is a beta distribution with the mean and variance of the hosts' own
    shares, so a host with few documents needs more failures than a large one.
    Documents without a host take no part.
    """
    hosts = ruled.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count("*").alias("n"), F.sum(F.col("_rules.failed").cast("long")).alias("failures")).checkpoint()
    mean, spread = hosts.agg(F.avg(F.col("failures") / F.col("n")), F.var_pop(F.col("failures") / F.col("n"))).first()
    mean = min(max(mean or 0.0, 1e-3), 1 - 1e-3)
    strength = min(max(mean * (1 - mean) / max(spread or 0.0, 1e-9) - 1, 2.0), 1000.0)
    return hosts.withColumn("rate", (F.col("failures") + mean * strength) / (F.col("n") + strength)).withColumn(
        "rejected", F.col("rate") > most)


def judged(ruled: DataFrame, host: str = "source", most: float = 0.6, clear: float = 0.02, small: int = 100_000) -> DataFrame:
    """Adds `kept`: no base rule failed, the host isn't rejected, and a document that fails another rule has a clear host.

    A host is clear if its shrunk share of failing documents is at most `clear`: a
    failure there is taken for an oddity of a good document. Documents without a
    host have none to clear them. Rejected and clear hosts are broadcast if they
    are counted to be few; else Spark joins and splits large hosts itself.
    """
    told = host_verdicts(ruled, host, most).withColumn("_clear", F.col("rate") <= clear).where("rejected or _clear").select(
        F.col(host).alias("_host"), F.col("rejected").alias("_bad"), "_clear").checkpoint()
    told = few(told, small)
    spared = F.coalesce("_clear", F.lit(False))
    return ruled.join(told, ruled[host] == told["_host"], "left").withColumn(
        "kept", ~F.col("_rules.base_failed") & ~F.coalesce("_bad", F.lit(False)) & (~F.col("_rules.failed") | spared)).drop(
        "_host", "_bad", "_clear")


def quality_report(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """One row per document: its counts, base_failed and kept. A null or empty text has no words and fails."""
    ruled = with_rules(docs.select(key, text, host), text).drop(text).checkpoint()
    return judged(ruled, host).select(
        key, *[f"_rules.{c}" for c in COUNTS], "_rules.base_failed", "kept")


def keep_good(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass, with their own columns."""
    return judged(with_rules(docs, text), host).where("kept").select(*docs.columns)
