"""The funnel's vocabulary for users of plain SQL: functions that Spark inlines, and views over written tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from stagewise.config import OTHER_STAGE_ORDER, FunnelConfig


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _cases(pairs: Iterable[tuple[str, str]], otherwise: str) -> str:
    return " ".join(["CASE", *[f"WHEN {condition} THEN {value}" for condition, value in pairs], f"ELSE {otherwise} END"])


def function_definitions(cfg: FunnelConfig = FunnelConfig()) -> dict[str, str]:
    """Signature and body of each function; all give what the column functions of the same name give."""
    orders = [(f"stage = {_text(label)}", str(order)) for label, order in cfg.stage_order_map()]
    classes = [(f"has_any(tags, array({', '.join(map(_text, tags))}))", _text(label)) for label, tags in cfg.seniority]
    milestones = [(f"startswith(upper(stage), {_text(prefix)})", _text(name)) for name, prefix in cfg.milestones]
    return {
        "has_any(a ARRAY<STRING>, b ARRAY<STRING>) RETURNS BOOLEAN": "coalesce(arrays_overlap(a, b), false)",
        "stage_order(stage STRING) RETURNS BIGINT": _cases(orders, str(OTHER_STAGE_ORDER)),
        "stage_milestone(stage STRING) RETURNS STRING": _cases(milestones, "NULL"),
        "seniority_class(tags ARRAY<STRING>) RETURNS STRING": _cases(classes, "NULL"),
        "referral_flag(tags ARRAY<STRING>) RETURNS BOOLEAN": f"coalesce(array_contains(tags, {_text(cfg.referral_tag)}), false)",
        "candidate_status(disqualified BOOLEAN, hired_at TIMESTAMP) RETURNS STRING": _cases(
            [("disqualified", "'disqualified'"), ("hired_at IS NOT NULL", "'hired'")], "'open'"),
    }


def create_functions(spark: SparkSession, cfg: FunnelConfig = FunnelConfig()) -> None:
    """Makes the functions available in this session's SQL."""
    for signature, body in function_definitions(cfg).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def create_views(spark: SparkSession, folder: str, names: Iterable[str] = ("stage_flow", "stage_intervals", "daily_stage")) -> None:
    """Makes tables that a job wrote under ``folder`` available by name in this session's SQL."""
    for name in names:
        spark.read.parquet(f"{folder}/{name}").createOrReplaceTempView(name)
