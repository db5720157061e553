"""Jobs over the candidate detail store: tags, skills, experience, screening
answers, disqualification reasons, duplicates and résumé routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagewise.functions.funnel import seniority_of_tag
from stagewise.functions.text import attachment_type, strip_lower
from stagewise.operators.latest import latest_by
from stagewise.operators.snapshots import details_current
from stagewise.plans.common import Funnel, as_date


def _details(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Current detail record per id (greatest fetched_at, then updated_at),
    reducing only ``columns`` so that wide text stays out of the shuffle.
    Ties beyond the two times are replays of one fetch."""
    if not columns:
        return Funnel(spark, base).details
    return details_current(Funnel(spark, base).read("candidate_records"),
                           tuple(dict.fromkeys(["id", *columns])))


def _reason() -> F.Column:
    r = strip_lower("disqualification_reason")
    return F.when(F.length(r) > 0, r)


def disqualification_reasons(spark: SparkSession, base: str) -> DataFrame:
    kept = _details(spark, base, "disqualified", "disqualification_reason").where(
        F.col("disqualified") == F.lit(True))
    per = kept.groupBy(_reason().alias("reason")).agg(F.count(F.lit(1)).alias("candidates"))
    total = kept.agg(F.count(F.lit(1)).alias("_total"))
    from stagewise.plans.reports import _with_total

    return _with_total(per, total).select(
        "reason", "candidates", (F.col("candidates") / F.col("_total")).alias("share"))


def disqualification_timing(spark: SparkSession, base: str) -> DataFrame:
    kept = _details(spark, base, "disqualified", "disqualification_reason", "created_at",
                    "disqualified_at").where((F.col("disqualified") == F.lit(True))
                                       & F.col("created_at").isNotNull()
                                       & F.col("disqualified_at").isNotNull())
    days = (F.unix_micros("disqualified_at") - F.unix_micros("created_at")) / F.lit(86400e6)
    return (kept.withColumn("days", days).groupBy(_reason().alias("reason"))
            .agg(F.count(F.lit(1)).alias("candidates"), F.avg("days").alias("mean_days"),
                 F.max("days").alias("max_days")))


def duplicate_candidates_by_email(spark: SparkSession, base: str) -> DataFrame:
    d = _details(spark, base, "email").select("id", strip_lower("email").alias("email_key"))
    d = d.where(F.col("email_key").isNotNull() & (F.col("email_key") != "")).distinct()
    per = d.groupBy("email_key").agg(F.count(F.lit(1)).alias("_n"),
                                     F.array_sort(F.collect_list("id")).alias("ids"))
    return per.where(F.col("_n") >= 2).select("email_key", "ids",
                                               F.col("_n").cast("int").alias("candidates"))


def tag_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    d = _details(spark, base, "tags").select("id", F.explode("tags").alias("tag"))
    d = d.where(F.col("tag").isNotNull()).distinct()
    per = d.groupBy("tag").agg(F.count(F.lit(1)).alias("candidates"))
    return per.select("tag", "candidates", seniority_of_tag("tag").alias("seniority"),
                      (F.col("tag") == F.lit("referrals")).alias("referral"))


def experience_entries_flat(spark: SparkSession, base: str) -> DataFrame:
    d = _details(spark, base, "experience_entries").select(
        "id", F.posexplode("experience_entries").alias("pos", "e"))
    return d.select("id", F.col("pos").cast("int").alias("position"), "e.company", "e.title",
                    "e.industry", "e.start_date", "e.end_date", "e.current")


def screening_answers_flat(spark: SparkSession, base: str) -> DataFrame:
    d = _details(spark, base, "answers").select("id", F.posexplode("answers").alias("pos", "a"))
    choices = F.coalesce(F.transform(F.col("a.answer.choices"), lambda c: c["body"]),
                         F.array().cast("array<string>"))
    return d.select("id", F.col("pos").cast("int").alias("position"),
                    F.col("a.question.body").alias("question"),
                    F.col("a.answer.body").alias("answer"),
                    F.col("a.answer.checked").alias("checked"), choices.alias("choices"))


def screening_answer_distribution(spark: SparkSession, base: str) -> DataFrame:
    d = _details(spark, base, "answers").select("id", F.explode("answers").alias("a"))
    texts = F.when(F.col("a.answer.body").isNotNull(), F.array(F.col("a.answer.body"))).otherwise(
        F.coalesce(F.transform(F.col("a.answer.choices"), lambda c: c["body"]),
                   F.array().cast("array<string>")))
    pairs = d.select("id", F.col("a.question.body").alias("question"),
                     F.explode(texts).alias("answer")).where(F.col("answer").isNotNull())
    return (pairs.distinct().groupBy("question", "answer")
            .agg(F.count(F.lit(1)).alias("candidates")))


def skills_frequency(spark: SparkSession, base: str) -> DataFrame:
    d = _details(spark, base, "skills").select("id", F.explode("skills").alias("s"))
    s = d.select("id", strip_lower(F.col("s.name")).alias("skill"))
    s = s.where(F.col("skill").isNotNull() & (F.col("skill") != "")).distinct()
    return s.groupBy("skill").agg(F.count(F.lit(1)).alias("candidates"))


def experience_coverage(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Distinct days covered by each candidate's experience entries.

    Overlapping ranges are merged with a running maximum of the end day over
    each candidate's entries sorted by start (gaps and islands), so no day is
    materialised.
    """
    day = F.lit(as_date(as_of)).cast("date")
    e = _details(spark, base, "experience_entries").select(
        "id", F.explode("experience_entries").alias("e"))
    end = F.when((F.col("e.current") == F.lit(True)) | F.col("e.end_date").isNull(), day
                 ).otherwise(F.col("e.end_date"))
    r = (e.select("id", F.col("e.start_date").alias("s"), end.alias("t"))
         .where(F.col("s").isNotNull() & (F.col("s") <= F.col("t"))))
    w = Window.partitionBy("id").orderBy("s", "t")
    prev_end = F.max(F.col("t")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    r = r.withColumn("_new", F.when(prev_end.isNull() | (F.col("s") > F.date_add(prev_end, 1)),
                                    1).otherwise(0))
    r = r.withColumn("_g", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    islands = r.groupBy("id", "_g").agg(F.min("s").alias("_s"), F.max("t").alias("_t"),
                                        F.count(F.lit(1)).alias("_n"))
    return islands.groupBy("id").agg(
        F.sum(F.datediff("_t", "_s") + 1).cast("int").alias("covered_days"),
        F.sum("_n").cast("int").alias("entries"), F.min("_s").alias("first_day"))


def resume_routes(details: DataFrame) -> DataFrame:
    kept = details.where(F.col("resume_url").isNotNull() & (F.col("resume_url") != ""))
    return kept.withColumn("ext", attachment_type("resume_url")).where(F.col("ext").isNotNull())


def resume_type_routing(spark: SparkSession, base: str) -> DataFrame:
    return resume_routes(_details(spark, base, "resume_url")).select("id", "resume_url", "ext")


def resume_backlog(spark: SparkSession, base: str) -> DataFrame:
    f = Funnel(spark, base)
    routes = resume_routes(details_current(f.read("candidate_records"),
                                           ("id", "resume_url", "updated_at"))).select(
        "id", "ext", "resume_url", "updated_at")
    texts = f.read("resume_texts").where(F.length("resume") > 0).select(
        F.col("id").alias("_tid"))
    files = f.read("resume_files").select(F.col("id").alias("_fid"))
    return (routes.join(texts, routes["id"] == texts["_tid"], "left_anti")
            .join(files, routes["id"] == files["_fid"], "left_anti"))


def attachment_archive(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Latest downloaded bytes per (id, type), with size and SHA-256.

    Writes the archive partitioned by type under ``out`` (a new folder under
    the work folder by default) and returns it as written.
    """
    from stagewise.session import run_dir

    files = Funnel(spark, base).read("resume_files").select("id", "ext", "content", "fetched_at")
    latest = latest_by(files, ["id", "ext"], ["fetched_at"])
    out_df = latest.select("id", "ext", "content", F.length("content").cast("bigint").alias("bytes"),
                           F.sha2(F.col("content"), 256).alias("sha256"), "fetched_at")
    out = out or run_dir(spark, "attachment_archive")
    out_df.write.mode("overwrite").partitionBy("ext").parquet(out)
    return spark.read.parquet(out).select("id", "ext", "content", "bytes", "sha256", "fetched_at")


def candidate_identity_clusters(spark: SparkSession, base: str
                                ) -> DataFrame:
    from stagewise.operators.graph import connected_components
    from stagewise.session import work_dir

    d = _details(spark, base, "email", "phone")
    email = strip_lower("email")
    digits = F.regexp_replace(F.col("phone"), r"[^0-9]", "")
    both = F.array(F.when(F.length(email) > 0, F.concat(F.lit("e:"), email)),
                   F.when(F.length(digits) >= 8, F.concat(F.lit("p:"), digits)))
    keys = (d.select("id", F.explode(both).alias("key")).where(F.col("key").isNotNull()))
    work_dir(spark)
    comp = connected_components(keys.distinct())
    sizes = comp.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = comp.join(sizes, "cluster_id")
    return out.where(F.col("cluster_size") >= 2).select(
        "id", "cluster_id", F.col("cluster_size").cast("int").alias("cluster_size"))
