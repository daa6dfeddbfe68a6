"""Row-level business rules of the clinic as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelane import settings as S


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contact_flags(phone: Column | str = "phone", consent: Column | str = "consent_form_received") -> tuple[Column, Column]:
    """``(missing_phone, missing_consent)``.

    A phone is missing when NULL or shorter than six characters after trimming spaces
    (length counts Unicode characters). Consent is missing when NULL or 0; other values
    such as 2 are not missing.
    """
    missing_phone = F.coalesce(F.length(F.trim(_col(phone))), F.lit(0)) < S.MIN_PHONE_LENGTH
    missing_consent = F.coalesce(_col(consent), F.lit(0)) == 0
    return missing_phone, missing_consent


def full_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """First name, a space, last name; a NULL part is empty and the space stays."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))


def outcome_label(status: Column | str = "status") -> Column:
    """1 for no-show or canceled, 0 for completed, NULL for anything else."""
    s = _col(status)
    return F.when(s.isin(*S.POSITIVE_STATUSES), F.lit(1)).when(s == "completed", F.lit(0)).cast("int")


def is_off_hours(hour: Column | str) -> Column:
    """Local start hour before opening or at/after closing."""
    h = _col(hour)
    return (h < S.OFFICE_OPENS_HOUR) | (h >= S.OFFICE_CLOSES_HOUR)


def heuristic_risk(rate: Column, new: Column, off_hours: Column, monday: Column) -> Column:
    """``clamp(100*rate + 15*new + 10*off_hours + 5*monday, 0, 100) / 100``."""
    w = S.HEURISTIC_WEIGHTS
    raw = (
        F.lit(w["rate"]) * F.coalesce(rate, F.lit(0.0))
        + F.lit(w["new"]) * new.cast("double")
        + F.lit(w["off_hours"]) * off_hours.cast("double")
        + F.lit(w["monday"]) * monday.cast("double")
    )
    return F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0)) / F.lit(100.0)


def risk_bucket(score: Column | str, high: float = S.HIGH_RISK, medium: float = S.MEDIUM_RISK) -> Column:
    """'high' at or above ``high``, 'medium' at or above ``medium``, else 'low'."""
    s = _col(score)
    return F.when(s >= F.lit(high), "high").when(s >= F.lit(medium), "medium").otherwise("low")


def bucket_score(bucket: Column | str) -> Column:
    """Score of an imported bucket name, any case and padding; unknown or NULL gives 0.5."""
    b = F.lower(F.trim(_col(bucket)))
    expr = F.lit(S.UNKNOWN_BUCKET_SCORE)
    for name, value in S.BUCKET_SCORES.items():
        expr = F.when(b == name, F.lit(value)).otherwise(expr)
    return expr


def priority_score(new: Column, risk: Column, missing_phone: Column, missing_consent: Column, off_hours: Column) -> Column:
    """``100*new + 80*risk + 40*missing_phone + 30*missing_consent + 10*off_hours``, summed in that order."""
    w = S.PRIORITY_WEIGHTS
    return (
        F.lit(w["new"]) * new.cast("double")
        + F.lit(w["risk"]) * risk
        + F.lit(w["missing_phone"]) * missing_phone.cast("double")
        + F.lit(w["missing_consent"]) * missing_consent.cast("double")
        + F.lit(w["off_hours"]) * off_hours.cast("double")
    )


def priority_reason(new: Column, missing_phone: Column, missing_consent: Column, bucket: Column) -> Column:
    """Comma-joined reasons: those that apply of new patient, missing phone, missing consent, then the risk bucket."""
    return F.concat_ws(
        ", ",
        F.when(new, F.lit("new patient")),
        F.when(missing_phone, F.lit("missing phone")),
        F.when(missing_consent, F.lit("missing consent")),
        F.concat(F.lit("risk "), bucket),
    )


def placeholder_email(name: Column, patient_id: Column) -> Column:
    """Trimmed, lower-cased name with spaces as '_', then '.<patient_id>@example.local'."""
    local = F.replace(F.lower(F.trim(name)), F.lit(" "), F.lit("_"))
    return F.concat(local, F.lit("."), patient_id.cast("string"), F.lit("@" + S.EMAIL_DOMAIN))


def format_percent(share: Column | str) -> Column:
    """A share as a percentage with one decimal and no thousands separator, e.g. ``92.0%``."""
    return F.format_string("%.1f%%", _col(share) * F.lit(100.0))


def format_euros(amount: Column | str) -> Column:
    """An amount in euros with two decimals and no thousands separator, e.g. ``€2070.00``."""
    return F.format_string("€%.2f", _col(amount))
