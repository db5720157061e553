"""Search and similarity jobs over stored résumé texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.functions.text import tokens
from stagewise.plans.common import Funnel

DEFAULT_TERMS = ("experiência", "example")


def resume_docs(resume_texts: DataFrame) -> DataFrame:
    """One text per id (the greatest in binary order); empty texts dropped."""
    one = resume_texts.groupBy("id").agg(F.max("resume").alias("resume"))
    return one.where(F.length("resume") > 0)


def _doc_terms(spark: SparkSession, base: str) -> DataFrame:
    docs = resume_docs(Funnel(spark, base).read("resume_texts"))
    return docs.select("id", F.explode(tokens("resume")).alias("term"))


def resume_term_frequency(spark: SparkSession, base: str) -> DataFrame:
    per_doc = _doc_terms(spark, base).groupBy("id", "term").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("term").agg(F.count(F.lit(1)).alias("documents"),
                                       F.sum("n").cast("bigint").alias("occurrences"))


def resume_keyword_search(spark: SparkSession, base: str,
                          terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """Candidates whose résumé holds every term as a whole token."""
    wanted = sorted({t.lower() for t in terms})
    if not wanted:
        raise ValueError("terms must not be empty")
    docs = resume_docs(Funnel(spark, base).read("resume_texts"))
    found = docs.select("id", F.filter(tokens("resume"), lambda t: t.isin(*wanted)).alias("found"))
    return found.where(F.size(F.array_distinct("found")) == len(wanted)).select(
        "id", F.size("found").cast("bigint").alias("hits"))


def shingle_sets(docs: DataFrame, width: int = 5) -> DataFrame:
    """(id, shingles): distinct 64-bit hashes of each run of ``width`` tokens;
    a shorter text has one shingle of all its tokens."""
    tok = docs.select("id", tokens("resume").alias("t"))
    n = F.size("t")
    runs = F.when(n < width, F.array(F.array_join("t", " "))).otherwise(
        F.transform(F.sequence(F.lit(1), n - width + 1),
                    lambda i: F.array_join(F.slice("t", i, width), " ")))
    return tok.select("id", F.array_sort(F.array_distinct(
        F.transform(runs, lambda s: F.xxhash64(s)))).alias("shingles"))


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (ka, kb, similarity) of distinct sets with Jaccard >= threshold, none missed.

    ``sets``: (set_key, shingles). With every set's shingles in one order,
    rarest first, two sets this similar share one among the first
    n - ceil(threshold * n) + 1 of each. Only those are joined, so common
    phrases hardly ever meet; the exact Jaccard then decides.
    """
    size = F.size("shingles")
    flat = sets.select("set_key", size.alias("n"), F.explode("shingles").alias("s"))
    counted = flat.join(flat.groupBy("s").agg(F.count(F.lit(1)).alias("sets")), "s")
    ranked = counted.groupBy("set_key", "n").agg(F.array_sort(F.collect_list(F.struct("sets", "s"))).alias("r"))
    # the small term keeps a product such as 0.7 * 10 from rounding up to 8
    first = F.col("n") - F.ceil(F.col("n") * threshold - 1e-9) + 1
    rare = (ranked.select("set_key", "n", F.explode(F.slice("r", F.lit(1), first.cast("int"))).alias("e"))
            .where("e.sets > 1").select("set_key", "n", "e.s").checkpoint())
    a, b = rare.toDF("ka", "na", "s"), rare.toDF("kb", "nb", "s")
    cand = (a.join(b, "s").where((F.col("ka") < F.col("kb"))
                                 & (F.least("na", "nb") >= F.greatest("na", "nb") * threshold - 1e-9))
            .select("ka", "kb").distinct())
    both = cand.join(sets.toDF("ka", "sa"), "ka").join(sets.toDF("kb", "sb"), "kb")
    inter = F.size(F.array_intersect("sa", "sb"))
    return both.select("ka", "kb", (inter / (F.size("sa") + F.size("sb") - inter)).alias("similarity")).where(
        F.col("similarity") >= threshold)


def resume_near_duplicates(spark: SparkSession, base: str, threshold: float = 0.7) -> DataFrame:
    """All pairs of candidates whose résumé shingle sets have Jaccard >= threshold.

    Equal shingle sets are compared once; their candidates join in afterwards,
    row by row, so that no task builds the pairs of a whole group.
    """
    docs = resume_docs(Funnel(spark, base).read("resume_texts"))
    keyed = shingle_sets(docs).withColumn("set_key", F.sha2(F.array_join("shingles", ","), 256)).checkpoint()
    sets = keyed.groupBy("set_key").agg(F.first("shingles").alias("shingles")).checkpoint()
    a, b = keyed.select("set_key", "id").toDF("ka", "x"), keyed.select("set_key", "id").toDF("kb", "y")
    across = similar_sets(sets, threshold).join(a, "ka").join(b, "kb").select("x", "y", "similarity")
    within = a.join(b, F.col("ka") == F.col("kb")).where("x < y").select("x", "y", F.lit(1.0).alias("similarity"))
    return across.unionByName(within).select(
        F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "similarity")
