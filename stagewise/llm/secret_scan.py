"""Secrets in texts, found once per content and rule version."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.llm.numbering import few
from stagewise.operators.changelog import batch_names, write_batch
from stagewise.session import run_dir


@dataclass(frozen=True)
class Rule:
    """A pattern whose `group` must have `least` characters; a changed rule needs a new version."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
_STATE = "struct<at:int,spans:array<struct<start:int,kind:int,stop:int>>>"


def blob(text: str = "text") -> Column:
    """Content address; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def spans(text: Column, rule: Rule, kind: int) -> Column:
    """Matches of a rule in code points, from the lengths of what lies between and in them."""
    pattern = F.lit(rule.pattern)
    sizes = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("whole"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("part"))

    def step(state: Column, size: Column) -> Column:
        start = state["at"] + size["gap"]
        stop = start + F.coalesce(size["whole"], F.lit(0))
        one = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop")))
        found = F.when(size["part"] >= rule.least, F.concat(state["spans"], one)).otherwise(state["spans"])
        return F.struct(stop.alias("at"), found.alias("spans")).cast(_STATE)

    none = F.from_json(F.lit('{"at":0,"spans":[]}'), _STATE)
    return F.when(text.rlike(rule.pattern), F.aggregate(sizes, none, step)["spans"]).otherwise(none["spans"])


def scan_new(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
             text: str = "text") -> DataFrame:
    """Rows to add to the ledger: blob, rules (names tried) and spans, for contents that lack some rule."""
    fresh = docs.select(blob(text).alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("_text")).dropDuplicates(["blob"])
    wanted = F.array(*[F.lit(r.name) for r in rules])
    if ledger is not None:
        tried = ledger.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("_tried"))
        fresh = fresh.join(tried, "blob", "left")
        wanted = F.array_except(wanted, F.coalesce("_tried", F.array().cast("array<string>")))
    fresh = fresh.withColumn("rules", wanted).where(F.size("rules") > 0)
    found = [F.when(F.array_contains("rules", r.name), spans(F.col("_text"), r, i)).otherwise(F.array())
             for i, r in enumerate(rules)]
    names = F.array(*[F.lit(r.name) for r in rules])
    return fresh.select("blob", "rules", F.transform(F.array_sort(F.concat(*found)), lambda s: F.struct(
        s["start"].alias("start"), s["stop"].alias("stop"), F.element_at(names, s["kind"] + 1).alias("rule"))).alias("spans"))


def scan(docs: DataFrame, folder: str | None = None, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Findings by content (blob, spans), after bringing the ledger in `folder` up to date.

    The ledger holds one row per content and scan, so that neither a copy, nor a
    later version of the corpus, nor a new rule scans a text again with a rule
    that has seen it. Findings of a rule's earlier versions, and of rules that are
    not asked for, are left out. The first run starts the ledger; without a folder
    a new one is taken. A run that stops before its write ends adds nothing.
    """
    spark, folder = docs.sparkSession, folder or run_dir(docs.sparkSession, "secret-ledger")
    done = batch_names(spark, folder)
    known = spark.read.parquet(folder) if done else None
    write_batch(scan_new(docs, known, rules, text), folder, int(done[-1]) + 1 if done else 1)
    names, kinds = F.array(*[F.lit(r.name) for r in rules]), F.array(*[F.lit(r.kind) for r in rules])
    found = spark.read.parquet(folder).select("blob", F.explode("spans").alias("span")).withColumn(
        "rank", F.array_position(names, F.col("span.rule")).cast("int")).where("rank > 0")
    span = F.struct("span.start", "rank", "span.stop", F.element_at(kinds, F.col("rank")).alias("kind"))
    return found.groupBy("blob").agg(F.array_sort(F.collect_set(span)).alias("spans"))


def joined(found: Column) -> Column:
    """kind:start:end of each span, comma-separated."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def secret_report(docs: DataFrame, folder: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: matches of each base kind, the digest of their spans, and all spans."""
    found = scan(docs, folder, text=text)
    everything = F.coalesce("spans", F.from_json(F.lit("[]"), found.schema["spans"].dataType))
    base = F.filter(everything, lambda s: s["kind"].isin("assign", "access", "hex"))
    return docs.select(key, blob(text).alias("blob")).join(found, "blob", "left").select(
        key, *[F.size(F.array_remove(F.transform(everything, lambda s: s["kind"] == kind), False)).cast("long")
               .alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(joined(base), 256).alias("base_sha256"), joined(everything).alias("spans"))


def masked(text: Column, found: Column) -> Column:
    """The text with each span replaced by [secret]; spans that meet share one."""
    def step(state: Column, span: Column) -> Column:
        gap = F.concat(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit("[secret]"))
        return F.struct(F.greatest(state["at"], span["stop"]).alias("at"), F.concat(
            state["out"], F.when(span["start"] >= state["at"], gap).otherwise("")).alias("out"))

    return F.aggregate(found, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def mask_secrets(docs: DataFrame, text: str = "text", small: int = 100_000) -> DataFrame:
    """The documents with their secrets masked; all rows and columns stay."""
    found = scan(docs, text=text).select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans")).checkpoint()
    found = few(found, small)
    clean = F.when(F.col("_spans").isNull(), F.col(text)).otherwise(masked(F.col(text), F.col("_spans")))
    return docs.withColumn("_own", blob(text)).join(found, F.col("_own") == F.col("_blob"), "left").withColumn(
        text, clean).select(*docs.columns)
