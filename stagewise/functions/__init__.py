"""Column expressions (JVM-side, codegen-friendly) used across the jobs."""

from stagewise.functions.funnel import (
    candidate_status,
    has_any,
    milestone_flag,
    referral_flag,
    seniority_class,
    stage_order,
)
from stagewise.functions.timefmt import parse_utc_text, utc_date, week_start, month_start
from stagewise.functions.text import attachment_type, normalise_label

__all__ = [
    "attachment_type",
    "candidate_status",
    "has_any",
    "milestone_flag",
    "month_start",
    "normalise_label",
    "parse_utc_text",
    "referral_flag",
    "seniority_class",
    "stage_order",
    "utc_date",
    "week_start",
]
