"""Season team ratings and the reports ranked on them.

:func:`team_season_stats` sums a season of ``team_games`` rows per team and derives twenty
efficiency metrics. Metric names ending in ``%`` are fractions. Division by zero gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtstats.schemas import STATS

SEASON_KEY = ["Gender", "Year", "Division", "Team"]
SUMMED = STATS + [f"opp_{s}" for s in STATS] + ["GP", "Win", "Loss"]
METRICS = [
    "FT%", "OREB%", "DREB%", "POSS", "opp_POSS", "AST%", "PPP", "opp_PPP", "eFG%", "opp_eFG%",
    "TOV%", "FTr", "3PAr", "STL%", "BLK%", "Pace", "opp_Pace", "ORtg", "DRtg", "NetRtg",
]
LEAGUE_METRICS = {"PPP": "PPP", "FTr": "FTr", "3PAr": "3PAr", "eFG%": "eFG%", "Pace": "Pace",
                  "OReb%": "OREB%", "DReb%": "DREB%"}


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _div(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def possessions(fga: Column, to: Column, fta: Column, orebs: Column) -> Column:
    """Estimated possessions: FGA + TO + 0.475*FTA - ORebs."""
    return (fga + to).cast("double") + F.lit(0.475) * fta.cast("double") - orebs.cast("double")


def team_season_stats(team_games: DataFrame) -> DataFrame:
    """Season sums, games, wins, losses and twenty metrics per Gender, Year, Division, Team.

    Every game copy counts: a game filed under both teams counts twice for each of them, which
    doubles the sums but leaves the ratios unchanged when every game has the same copies.
    """
    flagged = team_games.select(
        *SEASON_KEY,
        *[_c(s) for s in STATS],
        *[_c(f"opp_{s}") for s in STATS],
        F.lit(1).alias("GP"),
        F.when(_c("PTS") > _c("opp_PTS"), 1).otherwise(0).alias("Win"),
        F.when(_c("PTS") < _c("opp_PTS"), 1).otherwise(0).alias("Loss"),
    )
    sums = flagged.groupBy(*SEASON_KEY).agg(*[F.sum(_c(c)).alias(c) for c in SUMMED])
    poss = possessions(_c("FGA"), _c("TO"), _c("FTA"), _c("ORebs"))
    opp_poss = possessions(_c("opp_FGA"), _c("opp_TO"), _c("opp_FTA"), _c("opp_ORebs"))
    ppp = _div(_c("PTS"), poss)
    opp_ppp = _div(_c("opp_PTS"), opp_poss)
    metrics = {
        "FT%": _div(_c("FT"), _c("FTA")),
        "OREB%": _div(_c("ORebs"), _c("ORebs") + _c("opp_DRebs")),
        "DREB%": F.round(_div(_c("DRebs"), _c("DRebs") + _c("opp_ORebs")), 2),
        "POSS": poss,
        "opp_POSS": opp_poss,
        "AST%": _div(_c("AST"), _c("FGM")),
        "PPP": ppp,
        "opp_PPP": opp_ppp,
        "eFG%": _div(_c("FGM") + F.lit(0.5) * _c("3FG"), _c("FGA")),
        "opp_eFG%": _div(_c("opp_FGM") + F.lit(0.5) * _c("opp_3FG"), _c("opp_FGA")),
        "TOV%": _div(_c("TO"), poss),
        "FTr": _div(_c("FTA"), _c("FGA")),
        "3PAr": _div(_c("3FGA"), _c("FGA")),
        "STL%": _div(_c("STL"), opp_poss),
        "BLK%": _div(_c("BLK"), _c("opp_FGA")),
        "Pace": _div(poss, _c("GP")),
        "opp_Pace": _div(opp_poss, _c("GP")),
        "ORtg": ppp * 100,
        "DRtg": opp_ppp * 100,
        "NetRtg": ppp * 100 - opp_ppp * 100,
    }
    return sums.select(*SEASON_KEY, *[_c(c) for c in SUMMED],
                       *[expr.alias(name) for name, expr in metrics.items()])


def league_summary(season_stats: DataFrame) -> DataFrame:
    """Unweighted means over teams of seven metrics per Gender, Year, Division (NULLs skipped).

    A mean of team ratios, not a pooled ratio; ``DReb%`` averages the rounded team values.
    """
    return (
        season_stats.groupBy("Gender", "Year", "Division")
        .agg(*[F.avg(_c(src)).alias(out) for out, src in LEAGUE_METRICS.items()])
        .orderBy("Year", "Gender", "Division")
    )


def net_rating_leaders(season_stats: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` teams by NetRtg in each Gender, Year, Division; ties at the boundary all stay."""
    rated = season_stats.where(F.col("NetRtg").isNotNull())
    w = Window.partitionBy("Gender", "Year", "Division").orderBy(F.col("NetRtg").desc())
    return (
        rated.select("Gender", "Year", "Division", "Team", "NetRtg", F.rank().over(w).alias("rank"))
        .where(F.col("rank") <= top)
    )


def net_rating_percentiles(season_stats: DataFrame) -> DataFrame:
    """Each team's share of teams of its Gender, Year, Division with a strictly smaller NetRtg."""
    rated = season_stats.where(F.col("NetRtg").isNotNull())
    w = Window.partitionBy("Gender", "Year", "Division").orderBy("NetRtg")
    return rated.select("Gender", "Year", "Division", "Team", "NetRtg",
                        F.percent_rank().over(w).alias("pct_rank"))


def season_standings(season_stats: DataFrame) -> DataFrame:
    """Win, loss, winning share and standing (1 + teams with a better share) per division season."""
    pct = F.try_divide(F.col("Win").cast("double"), (F.col("Win") + F.col("Loss")).cast("double"))
    with_pct = season_stats.select("Gender", "Year", "Division", "Team", "Win", "Loss", pct.alias("win_pct"))
    w = Window.partitionBy("Gender", "Year", "Division").orderBy(F.col("win_pct").desc_nulls_last())
    return with_pct.select(
        "*", F.when(F.col("win_pct").isNotNull(), F.rank().over(w)).cast("int").alias("standing")
    )
