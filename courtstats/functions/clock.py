"""Game clock, score and shot-value expressions, all built from native Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtstats.schemas import (
    MADE,
    MINUTES_AFTER_PERIOD,
    OVERTIME_SECONDS,
    PERIOD_START_SECONDS,
    REGULATION_SECONDS,
    SHOT_POINTS,
)


def int_part(parts: Column, index: int) -> Column:
    """Element ``index`` (1-based) of a split string as an integer; NULL when missing or not an integer."""
    return F.try_element_at(parts, F.lit(index)).try_cast("int")


def minutes_after_period(period: Column) -> Column:
    """Regulation minutes left once ``period`` ends: 0 for the last period, overtime or anything else."""
    expr = None
    for name, minutes in MINUTES_AFTER_PERIOD.items():
        expr = (F.when(period == name, F.lit(minutes)) if expr is None
                else expr.when(period == name, F.lit(minutes)))
    return expr.otherwise(F.lit(0))


def clock_seconds(time_left: Column) -> Column:
    """60*minutes + seconds of a ``minutes:seconds`` clock; NULL when malformed or too large for an integer."""
    parts = F.split(time_left, ":")
    return F.try_add(F.try_multiply(int_part(parts, 1), F.lit(60)), int_part(parts, 2))


def seconds_left(period: Column, time_left: Column) -> Column:
    """Seconds left in regulation: 60*minutes + seconds of TimeLeft plus the periods still to come."""
    return F.try_add(clock_seconds(time_left), minutes_after_period(period) * 60)


def score_parts(score: Column) -> tuple[Column, Column]:
    """(away, home) points of an ``away-home`` score; each NULL when missing or not an integer."""
    parts = F.split(score, "-")
    return int_part(parts, 1), int_part(parts, 2)


def strict_score_parts(score: Column) -> tuple[Column, Column]:
    """(away, home) of a score that is exactly two digit groups joined by '-'; NULLs otherwise."""
    ok = score.rlike(r"^[0-9]+-[0-9]+$")
    away, home = score_parts(score)
    return F.when(ok, away), F.when(ok, home)


def shot_value(action: Column) -> Column:
    """Points a made shot of this action is worth; 0 for anything that is not a shot."""
    expr = None
    for name, points in SHOT_POINTS.items():
        expr = (F.when(action == name, F.lit(points)) if expr is None
                else expr.when(action == name, F.lit(points)))
    return expr.otherwise(F.lit(0))


def points_scored(action: Column, status: Column) -> Column:
    """Points a play line scores: its shot value when Status is exactly 'made', else 0."""
    return F.when(status == MADE, shot_value(action)).otherwise(F.lit(0))


def elapsed_seconds(period: Column, time_left: Column) -> Column:
    """Game time elapsed at a line: period start + period length - TimeLeft; NULL when unreadable.

    Halves are 1200 s, quarters 600 s, and the n-th overtime ('1st OT', '2nd OT', ...) starts at
    2400 + 300*(n-1) and lasts 300 s.
    """
    start_and_length = None
    for name, (start, length) in PERIOD_START_SECONDS.items():
        value = F.lit(start + length)
        start_and_length = (F.when(period == name, value) if start_and_length is None
                            else start_and_length.when(period == name, value))
    ot_number = F.regexp_extract(period, r"^([0-9]+)(st|nd|rd|th) OT$", 1).try_cast("int")
    ot_end = F.try_add(F.lit(REGULATION_SECONDS), F.try_multiply(ot_number, F.lit(OVERTIME_SECONDS)))
    period_end = start_and_length.otherwise(F.when(ot_number >= 1, ot_end))
    return F.try_subtract(period_end, clock_seconds(time_left))
