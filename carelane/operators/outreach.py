"""Reminder messages for the callback list's reachable patients."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelane.functions.rules import full_name, placeholder_email
from carelane.functions.timecols import local_date, local_hour, local_minute
from carelane.settings import BUSINESS_TZ

# The clinic's reminder text; {patient_name}, {physio_name}, {appt_date} and {appt_time} are filled per row.
REMINDER_TEMPLATE = """Hi {patient_name},

This is a friendly reminder of your physiotherapy appointment with {physio_name}
on {appt_date} at {appt_time}.

If you need to reschedule, please reply or call us so we can offer the slot to another patient in need.

Thank you,
Clinic Reception
"""

_FIELD = re.compile(r"\{(\w+)\}")


def render_template(template: str, fields: dict[str, Column]) -> Column:
    """Fill ``{name}`` placeholders of ``template`` with columns, as one ``concat`` expression."""
    parts: list[Column] = []
    pos = 0
    for m in _FIELD.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos : m.start()]))
        name = m.group(1)
        if name not in fields:
            raise KeyError(f"template field {name!r} has no column")
        parts.append(F.coalesce(fields[name].cast("string"), F.lit("")))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def patient_emails(patients: DataFrame) -> DataFrame:
    """One stand-in e-mail address per distinct patient row."""
    return patients.select("patient_id", "first_name", "last_name").distinct().select(
        "patient_id", placeholder_email(full_name(), F.col("patient_id")).alias("email")
    )


def reminder_messages(eligible: DataFrame, template: str = REMINDER_TEMPLATE, tz: str = BUSINESS_TZ) -> DataFrame:
    """One message per eligible list row: file name, recipient, subject and rendered body, plus its day."""
    date_s = F.date_format(local_date("appt_start", tz), "yyyy-MM-dd")
    time_s = F.concat(
        F.lpad(local_hour("appt_start", tz).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(local_minute("appt_start", tz).cast("string"), 2, "0"),
    )
    email = placeholder_email(F.col("patient_name"), F.col("patient_id"))
    fields = {
        "patient_name": F.col("patient_name"),
        "physio_name": F.col("physio_name"),
        "appt_date": date_s,
        "appt_time": time_s,
        "fake_email": email,
        "email": email,
    }
    return eligible.select(
        local_date("appt_start", tz).alias("day"),
        F.concat(date_s, F.lit("_"), F.col("appointment_id").cast("string"), F.lit("_reminder.txt")).alias("file_name"),
        F.concat(F.col("patient_name"), F.lit(" <"), email, F.lit(">")).alias("recipient"),
        F.concat(F.lit("Appointment reminder for "), date_s, F.lit(" at "), time_s).alias("subject"),
        render_template(template, fields).alias("body"),
    )


PLACEHOLDER_EMAIL_SQL = """
SELECT patient_id,
       replace(lower(trim(coalesce(first_name, '') || ' ' || coalesce(last_name, ''), ' ')), ' ', '_')
         || '.' || CAST(patient_id AS VARCHAR) || '@example.local' AS email
FROM (SELECT DISTINCT patient_id, first_name, last_name FROM patients)
"""
