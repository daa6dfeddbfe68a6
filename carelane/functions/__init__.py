"""Column expressions: local time, parsing and the clinic's row-level business rules.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from carelane.functions.rules import (
    bucket_score,
    contact_flags,
    full_name,
    heuristic_risk,
    is_off_hours,
    outcome_label,
    placeholder_email,
    priority_reason,
    priority_score,
    risk_bucket,
)
from carelane.functions.timecols import (
    day_bounds,
    lead_days,
    local_date,
    local_hour,
    local_minute,
    local_weekday,
    parse_local_instant,
    whole_seconds,
)

__all__ = [
    "bucket_score",
    "contact_flags",
    "day_bounds",
    "full_name",
    "heuristic_risk",
    "is_off_hours",
    "lead_days",
    "local_date",
    "local_hour",
    "local_minute",
    "local_weekday",
    "outcome_label",
    "parse_local_instant",
    "placeholder_email",
    "priority_reason",
    "priority_score",
    "risk_bucket",
    "whole_seconds",
]
