"""Win-prediction training rows: game states labelled with the home result and both teams' ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstats.schemas import RATINGS

STATE_COLUMNS = [
    "Year", "Gender", "Division", "Date", "Home_Team", "Away_Team", "Seconds_Left", "Action", "Status",
    "Home_Score", "Away_Score", "Home_Margin",
]
LABEL = "Home_Team_Win"
ORDER = ["Year", "Gender", "Division", "Date", "Home_Team", "Away_Team", "Seconds_Left"]
RATING_KEY = ["Gender", "Division", "Year"]


def game_labels(team_games: DataFrame, home_away: DataFrame) -> DataFrame:
    """Distinct (game copy, home, away, label) rows.

    ``Home_Team_Win`` is 1 when the row's side won and is the home side, or lost and is the away
    side. On equal points a copy therefore gets label 0 from its home row and 1 from its away row,
    so its plays appear with both labels.
    """
    keys = ["File_Team", "Date", "Gender", "Division", "Year"]
    joined = team_games.join(home_away, keys)
    win = F.col("PTS") > F.col("opp_PTS")
    is_home = F.col("Team") == F.col("Home_Team")
    label = F.when((win & is_home) | (~win & ~is_home), 1).otherwise(0)
    return joined.select(*keys, "Home_Team", "Away_Team", label.alias(LABEL)).distinct()


def side_ratings(season_stats: DataFrame, side: str) -> DataFrame:
    return season_stats.select(
        "Gender", "Division", "Year", F.col("Team").alias(f"{side}_Team"),
        *[F.col(f"`{r}`").alias(f"{r}_{side}") for r in RATINGS],
    )


def win_features(plays: DataFrame, team_games: DataFrame, season_stats: DataFrame, home_away: DataFrame,
                 year: str | None = "2017", ordered: bool = True) -> DataFrame:
    """Distinct game states with both teams' season ratings and a home-win label.

    The ratings cover the whole season, the labelled game included, so they carry some of the
    outcome. ``year=None`` keeps every season. Labels are joined to de-duplicated states, and
    states are de-duplicated before the ratings are added: each rating key has one row, so the
    result equals de-duplicating the fully joined rows.
    """
    if year is not None:
        plays = plays.where(F.col("Year") == year)
        team_games = team_games.where(F.col("Year") == year)
        season_stats = season_stats.where(F.col("Year") == year)
    labels = game_labels(team_games, home_away)
    copy_key = ["Gender", "Year", "Division", "File_Team", "Date"]
    plays_cols = copy_key + ["Seconds_Left", "Action", "Status", "Home_Score", "Away_Score", "Home_Margin"]
    states = (
        plays.select(*plays_cols).join(labels, copy_key)
        .select(*STATE_COLUMNS, LABEL)
        .repartition(*RATING_KEY, "Home_Team")  # a game's states stay together, and where their ratings are joined
        .distinct()
    )
    rated = (
        states.join(side_ratings(season_stats, "Home"), ["Gender", "Division", "Year", "Home_Team"])
        .join(side_ratings(season_stats, "Away"), ["Gender", "Division", "Year", "Away_Team"])
    )
    out = rated.select(*STATE_COLUMNS, LABEL, *[f"`{r}_Home`" for r in RATINGS],
                       *[f"`{r}_Away`" for r in RATINGS])
    if ordered:
        out = out.orderBy(*[F.col(c).desc() for c in ORDER])
    return out
