"""Shooting reports over cleaned plays: points per shot, shot mix, clutch and shot-clock profiles.

All of them are conditional aggregates: one pass over ``plays`` with map-side partial
aggregation, never a join of filtered copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtstats.functions.clock import shot_value
from courtstats.schemas import FIELD_GOAL_ACTIONS, MADE, MISSED, SHOT_ACTIONS, TEAM_PLAYER

SEASON_TEAM = ["Gender", "Year", "Team"]


def _count_if(cond: Column) -> Column:
    return F.count_if(cond)


def shot_cells(plays: DataFrame, complete_cells_only: bool = True) -> DataFrame:
    """Made and missed counts per (Action, Shot_Clock) cell.

    By default only cells with a non-NULL Action and Shot_Clock and both counts above 0 are kept,
    so a cell with only makes or only misses does not count.
    """
    cells = plays.groupBy("Action", "Shot_Clock").agg(
        _count_if(F.col("Status") == MADE).alias("count_made"),
        _count_if(F.col("Status") == MISSED).alias("count_missed"),
    )
    return valued_cells(cells, complete_cells_only)


def valued_cells(cells: DataFrame, complete_cells_only: bool = True) -> DataFrame:
    """Attempts and points of counted cells."""
    if complete_cells_only:
        cells = cells.where(
            F.col("Action").isNotNull() & F.col("Shot_Clock").isNotNull()
            & (F.col("count_made") > 0) & (F.col("count_missed") > 0)
        )
    return cells.select(
        "Action", "Shot_Clock", "count_made",
        (F.col("count_made") + F.col("count_missed")).alias("attempts"),
        (F.col("count_made") * shot_value(F.col("Action"))).alias("points"),
    )


def pps_totals(cells: DataFrame, key: str) -> DataFrame:
    return cells.groupBy(key).agg(
        F.sum("count_made").alias("total_made"),
        F.sum("attempts").alias("total_attempts"),
        F.sum("points").alias("total_points"),
    ).withColumn("PPS", F.try_divide(F.col("total_points").cast("double"), F.col("total_attempts").cast("double")))


def pps_by_action(plays: DataFrame, complete_cells_only: bool = True) -> DataFrame:
    """Points per shot for each shot type, over the kept (Action, Shot_Clock) cells."""
    return pps_totals(shot_cells(plays, complete_cells_only), "Action")


def pps_by_shot_clock(plays: DataFrame, complete_cells_only: bool = True) -> DataFrame:
    """Points per shot for each shot-clock second, ordered by Shot_Clock."""
    return pps_totals(shot_cells(plays, complete_cells_only), "Shot_Clock").orderBy("Shot_Clock")


def _shots(plays: DataFrame) -> DataFrame:
    return plays.where(F.col("Action").isin(*SHOT_ACTIONS) & F.col("Status").isin(MADE, MISSED))


def clutch_pps(plays: DataFrame, seconds: int = 300, margin: int = 5) -> DataFrame:
    """Each team's shooting in the last ``seconds`` with the home margin within ``margin`` points."""
    clutch = _shots(plays).where(
        (F.col("Seconds_Left") <= seconds) & F.col("Home_Margin").between(-margin, margin)
    )
    made = F.col("Status") == MADE
    out = clutch.groupBy(*SEASON_TEAM).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(made).alias("made"),
        F.sum(F.when(made, shot_value(F.col("Action"))).otherwise(0)).cast("long").alias("points"),
    )
    return out.withColumn("pps", F.col("points") / F.col("attempts"))


def team_shot_mix(plays: DataFrame) -> DataFrame:
    """Each team's attempts, makes, share of its shots and accuracy by shot type per season."""
    per_action = _shots(plays).groupBy(*SEASON_TEAM, "Action").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("Status") == MADE).alias("made"),
    )
    # The team total is a window over the few action rows of one team-season.
    team_total = F.sum("attempts").over(Window.partitionBy(*SEASON_TEAM))
    return per_action.select(
        *SEASON_TEAM, "Action", "attempts", "made",
        (F.col("attempts") / team_total).alias("share"),
        (F.col("made") / F.col("attempts")).alias("fg_pct"),
    )


def player_shooting_by_action(plays: DataFrame) -> DataFrame:
    """Each player's attempts, makes and accuracy by shot type per season (team plays left out)."""
    shots = _shots(plays).where(F.col("Player").isNotNull() & (F.col("Player") != TEAM_PLAYER))
    out = shots.groupBy(*SEASON_TEAM, "Player", "Action").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("Status") == MADE).alias("made"),
    )
    return out.withColumn("fg_pct", F.col("made") / F.col("attempts"))


def team_shot_clock_profile(plays: DataFrame, late_seconds: int = 5) -> DataFrame:
    """How early or late in the shot clock each team shoots, and its points per late attempt."""
    fga = plays.where(
        F.col("Action").isin(*FIELD_GOAL_ACTIONS) & F.col("Status").isin(MADE, MISSED)
        & F.col("Shot_Clock").isNotNull()
    )
    late = F.col("Shot_Clock") <= late_seconds
    out = fga.groupBy(*SEASON_TEAM).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.avg("Shot_Clock").alias("avg_shot_clock"),
        F.count_if(late).alias("_late"),
        F.sum(F.when(late & (F.col("Status") == MADE), shot_value(F.col("Action"))).otherwise(0)).alias("_late_points"),
    )
    return out.select(
        *SEASON_TEAM, "attempts", "avg_shot_clock",
        (F.col("_late") / F.col("attempts")).alias("late_share"),
        F.try_divide(F.col("_late_points").cast("double"), F.col("_late").cast("double")).alias("late_pps"),
    )
