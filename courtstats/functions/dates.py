"""Game dates and tip-off times, written month/day/year with or without zero padding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def game_date(date_text: Column) -> Column:
    """Calendar date of ``M/D/YYYY`` or ``MM/DD/YYYY`` text; NULL when it does not read."""
    ok = date_text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
    return F.when(ok, F.try_to_date(date_text, "M/d/yyyy"))


def tipoff(date_text: Column, time_text: Column) -> Column:
    """Tip-off timestamp (session time zone, UTC in these jobs) of a date and an ``HH:MM`` time."""
    ok = date_text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$") & time_text.rlike(r"^[0-9]{1,2}:[0-9]{2}$")
    return F.when(ok, F.try_to_timestamp(F.concat_ws(" ", date_text, time_text), F.lit("M/d/yyyy H:mm")))
