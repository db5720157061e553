"""Funnel classification expressions: stage order, seniority, status, flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stagewise.config import OTHER_STAGE_ORDER, FunnelConfig


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_any(arr, values) -> Column:
    """True when the array shares an element with ``values``; never null."""
    return F.coalesce(F.arrays_overlap(_col(arr), F.array(*[F.lit(v) for v in values])),
                      F.lit(False))


def referral_flag(tags="tags", cfg: FunnelConfig = FunnelConfig()) -> Column:
    return F.coalesce(F.array_contains(_col(tags), cfg.referral_tag), F.lit(False))


def seniority_class(tags="tags", cfg: FunnelConfig = FunnelConfig()) -> Column:
    """First class whose tag list overlaps the tags, else null."""
    expr = None
    for label, values in cfg.seniority:
        cond = has_any(tags, values)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def seniority_of_tag(tag="tag", cfg: FunnelConfig = FunnelConfig()) -> Column:
    expr = None
    for label, values in cfg.seniority:
        cond = _col(tag).isin(*values)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def candidate_status(disqualified="disqualified", hired_at="hired_at") -> Column:
    return (F.when(_col(disqualified) == F.lit(True), F.lit("disqualified"))
            .when(_col(hired_at).isNotNull(), F.lit("hired"))
            .otherwise(F.lit("open")))


def stage_order(stage="stage", cfg: FunnelConfig = FunnelConfig()) -> Column:
    """Funnel position of an exact stage label; anything else (null too) is 10."""
    expr = None
    for label, order in cfg.stage_order_map():
        cond = _col(stage) == F.lit(label)
        expr = (F.when(cond, F.lit(order)) if expr is None else expr.when(cond, F.lit(order)))
    return expr.otherwise(F.lit(OTHER_STAGE_ORDER)).cast("bigint")


def milestone_flag(stage_name="stage_name", prefix: str = "") -> Column:
    """Upper-cased stage name starts with ``prefix`` (null for a null name)."""
    return F.upper(_col(stage_name)).startswith(prefix)


def milestone_of_label(stage_name="stage_name", cfg: FunnelConfig = FunnelConfig()) -> Column:
    expr = None
    for name, prefix in cfg.milestones:
        cond = milestone_flag(stage_name, prefix)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))
