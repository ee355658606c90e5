"""Game-level reports from ``team_games``: logs, form, streaks, rest, head-to-head, home court, pace.

A team's own copy of a game is the row whose Team is the File_Team, so each game counts once per
team. Per-team windows hold one team-season (a few dozen games), never a growing group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtstats.functions.dates import game_date
from courtstats.operators.ratings import possessions

TEAM_SEASON = ["Gender", "Year", "Division", "Team"]


def own_copies(team_games: DataFrame) -> DataFrame:
    """Rows of a team's own copy of each game (Team = File_Team)."""
    return team_games.where(F.col("Team") == F.col("File_Team"))


def team_game_log(team_games: DataFrame) -> DataFrame:
    """Each covered team's games in date order with result, game number and running record.

    Games are ordered by calendar date, then Time and opponent (missing values last); points break
    any remaining tie so game numbers are reproducible.
    """
    own = own_copies(team_games)
    result = (F.when(F.col("PTS") > F.col("opp_PTS"), "W")
              .when(F.col("PTS") < F.col("opp_PTS"), "L").otherwise("T"))
    w = Window.partitionBy(*TEAM_SEASON).orderBy(
        game_date(F.col("Date")).asc_nulls_last(), F.col("Time").asc_nulls_last(),
        F.col("opp_Team").asc_nulls_last(), "PTS", "opp_PTS")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    logged = own.select(*TEAM_SEASON, "Date", "Time", "opp_Team", "PTS", "opp_PTS", result.alias("result"))
    return logged.select(
        "*",
        F.row_number().over(w).cast("int").alias("game_no"),
        F.count_if(F.col("result") == "W").over(running).alias("wins"),
        F.count_if(F.col("result") == "L").over(running).alias("losses"),
    )


def rolling_form(game_log: DataFrame, games: int = 5) -> DataFrame:
    """Mean points margin and wins over each team's last ``games`` games at every game."""
    w = Window.partitionBy(*TEAM_SEASON).orderBy("game_no").rowsBetween(-(games - 1), Window.currentRow)
    return game_log.select(
        *TEAM_SEASON, "game_no",
        F.avg((F.col("PTS") - F.col("opp_PTS")).cast("double")).over(w).alias(f"avg_margin_last{games}"),
        F.count_if(F.col("result") == "W").over(w).cast("int").alias(f"wins_last{games}"),
    )


def win_streaks(game_log: DataFrame) -> DataFrame:
    """Longest run of consecutive wins and of losses per team-season; a tie breaks both."""
    by_result = Window.partitionBy(*TEAM_SEASON, "result").orderBy("game_no")
    islands = game_log.withColumn("_island", F.col("game_no") - F.row_number().over(by_result))
    runs = islands.groupBy(*TEAM_SEASON, "result", "_island").agg(F.count(F.lit(1)).alias("_len"))
    return runs.groupBy(*TEAM_SEASON).agg(
        F.coalesce(F.max(F.when(F.col("result") == "W", F.col("_len"))), F.lit(0)).cast("int").alias("longest_win_streak"),
        F.coalesce(F.max(F.when(F.col("result") == "L", F.col("_len"))), F.lit(0)).cast("int").alias("longest_loss_streak"),
    )


def rest_days_effect(game_log: DataFrame, cap: int = 7) -> DataFrame:
    """Win share by days of rest since the previous game (capped at ``cap``)."""
    w = Window.partitionBy(*TEAM_SEASON).orderBy("game_no")
    day = game_date(F.col("Date"))
    with_prev = game_log.select(
        "Gender", "result", "game_no", day.alias("_day"),
        F.lag("game_no").over(w).alias("_prev_no"),
        F.lag(day).over(w).alias("_prev_day"),
    )
    rested = with_prev.where(
        (F.col("_prev_no") == F.col("game_no") - 1) & F.col("_day").isNotNull() & F.col("_prev_day").isNotNull()
    ).select("Gender", "result", F.least(F.datediff("_day", "_prev_day"), F.lit(cap)).cast("int").alias("rest_days"))
    out = rested.groupBy("Gender", "rest_days").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("result") == "W").alias("wins"))
    return out.withColumn("win_share", F.col("wins") / F.col("games"))


def distinct_games(team_games: DataFrame) -> DataFrame:
    """One row per game: both copies and both directions of a game merge.

    ``team_a`` is the lesser team name, ``team_b`` the greater, with their points.
    """
    a_first = F.col("Team") < F.col("opp_Team")
    return team_games.select(
        "Gender", "Year", "Date", "Time",
        F.least("Team", "opp_Team").alias("team_a"),
        F.greatest("Team", "opp_Team").alias("team_b"),
        F.when(a_first, F.col("PTS")).otherwise(F.col("opp_PTS")).alias("a_pts"),
        F.when(a_first, F.col("opp_PTS")).otherwise(F.col("PTS")).alias("b_pts"),
    ).distinct()


def head_to_head(team_games: DataFrame) -> DataFrame:
    """All-time record of every pair of teams that met, per gender."""
    games = distinct_games(team_games)
    return games.groupBy("Gender", "team_a", "team_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("a_pts") > F.col("b_pts")).alias("a_wins"),
        F.count_if(F.col("b_pts") > F.col("a_pts")).alias("b_wins"),
        F.sum("a_pts").cast("long").alias("a_points"),
        F.sum("b_pts").cast("long").alias("b_points"),
    )


def home_court_advantage(team_games: DataFrame, home_away: DataFrame) -> DataFrame:
    """How often and by how much home teams win, per gender, season and division (home team's copy)."""
    keys = ["File_Team", "Date", "Gender", "Division", "Year"]
    home_rows = team_games.join(home_away, keys).where(
        (F.col("Team") == F.col("Home_Team")) & (F.col("Team") == F.col("File_Team")))
    out = home_rows.groupBy("Gender", "Year", "Division").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("PTS") > F.col("opp_PTS")).alias("home_wins"),
        F.avg((F.col("PTS") - F.col("opp_PTS")).cast("double")).alias("avg_home_margin"),
    )
    return out.select("Gender", "Year", "Division", "games", "home_wins",
                      (F.col("home_wins") / F.col("games")).alias("home_win_share"), "avg_home_margin")


def game_pace(team_games: DataFrame) -> DataFrame:
    """Estimated possessions of both sides and pace of every game, from each team's own copy."""
    own = own_copies(team_games)
    poss = possessions(F.col("FGA"), F.col("TO"), F.col("FTA"), F.col("ORebs"))
    opp = possessions(F.col("opp_FGA"), F.col("opp_TO"), F.col("opp_FTA"), F.col("opp_ORebs"))
    return own.select(
        "Gender", "Year", "Division", "Date", "Time", "File_Team", "Team", "opp_Team",
        poss.alias("poss"), opp.alias("opp_poss"), ((poss + opp) / 2).alias("pace"),
    )


def pace_quantiles_approx(pace: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of game pace per gender, season and division."""
    q = F.percentile_approx("pace", [0.1, 0.5, 0.9], accuracy)
    out = pace.where(F.col("pace").isNotNull()).groupBy("Gender", "Year", "Division").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("Gender", "Year", "Division", "n",
                      F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))
