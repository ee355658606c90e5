"""Team strength models: Elo, opponent-adjusted ratings and nearest rating profiles.

Elo and the least-squares ratings need all games of a set of connected teams together. Teams are
first split into connected components (one per league-season in practice) with a Spark job, and
each component is solved in one grouped pandas call; a component never spans leagues, so the
groups do not grow with the number of leagues.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstats.functions.dates import game_date
from courtstats.functions.graph import connected_components
from courtstats.operators.schedule import distinct_games
from courtstats.session import share_package_path
from courtstats.schemas import RATINGS

SEASON = ["Gender", "Year"]


def _games_with_component(team_games: DataFrame, games: DataFrame | None = None) -> DataFrame:
    games = games if games is not None else distinct_games(team_games)
    labels = connected_components(games, SEASON, "team_a", "team_b")
    return games.join(labels.withColumnRenamed("node", "team_a"), SEASON + ["team_a"])


ELO_SCHEMA = "Gender string, Year string, Team string, games bigint, elo double"


def _elo(pdf: pd.DataFrame, k: float = 20.0, start: float = 1500.0) -> pd.DataFrame:
    pdf = pdf.sort_values(["_day", "_time_missing", "Time", "team_a", "team_b"], kind="mergesort")
    rating: dict[str, float] = {}
    games: dict[str, int] = {}
    for a, b, pa, pb in zip(pdf["team_a"], pdf["team_b"], pdf["a_pts"], pdf["b_pts"]):
        ra, rb = rating.get(a, start), rating.get(b, start)
        expected = 1.0 / (1.0 + 10.0 ** ((rb - ra) / 400.0))
        score = 1.0 if pa > pb else (0.5 if pa == pb else 0.0)
        rating[a] = ra + k * (score - expected)
        rating[b] = rb - k * (score - expected)
        games[a] = games.get(a, 0) + 1
        games[b] = games.get(b, 0) + 1
    first = pdf.iloc[0]
    teams = sorted(rating)
    return pd.DataFrame({"Gender": first["Gender"], "Year": first["Year"], "Team": teams,
                         "games": [games[t] for t in teams], "elo": [rating[t] for t in teams]})


def elo_ratings(team_games: DataFrame) -> DataFrame:
    """End-of-season Elo (K = 20, start 1500, no home edge), games applied in date order.

    Games whose date does not read are skipped. Ties in date are ordered by Time (missing last),
    then the two team names.
    """
    games = distinct_games(team_games).withColumn("_day", game_date(F.col("Date"))).where(F.col("_day").isNotNull())
    with_comp = _games_with_component(team_games, games.drop("_day")).withColumn("_day", game_date(F.col("Date")))
    prepared = with_comp.select(
        *SEASON, "component", "_day", F.col("Time").isNull().alias("_time_missing"),
        F.coalesce("Time", F.lit("")).alias("Time"), "team_a", "team_b", "a_pts", "b_pts")
    share_package_path(prepared.sparkSession)
    return prepared.groupBy(*SEASON, "component").applyInPandas(lambda pdf: _elo(pdf), ELO_SCHEMA)


ADJUSTED_SCHEMA = "Gender string, Year string, Team string, games bigint, avg_margin double, rating double"


def _least_squares(pdf: pd.DataFrame) -> pd.DataFrame:
    names = np.unique(np.concatenate([pdf["team_a"].to_numpy(), pdf["team_b"].to_numpy()]))
    n = len(names)
    ia = np.searchsorted(names, pdf["team_a"].to_numpy())
    ib = np.searchsorted(names, pdf["team_b"].to_numpy())
    margin = (pdf["a_pts"].to_numpy(dtype=float) - pdf["b_pts"].to_numpy(dtype=float))
    # Normal equations L r = b of sum (r_a - r_b - margin)^2; L is the game-count Laplacian.
    b = np.bincount(ia, weights=margin, minlength=n) - np.bincount(ib, weights=margin, minlength=n)
    deg = np.bincount(ia, minlength=n) + np.bincount(ib, minlength=n)
    rating = _conjugate_gradient(ia, ib, deg.astype(float), b)
    own = np.bincount(ia, weights=margin, minlength=n) - np.bincount(ib, weights=margin, minlength=n)
    first = pdf.iloc[0]
    return pd.DataFrame({"Gender": first["Gender"], "Year": first["Year"], "Team": names,
                         "games": deg.astype("int64"), "avg_margin": own / deg, "rating": rating})


def _conjugate_gradient(ia, ib, deg, b, tol: float = 1e-11, max_iter: int = 100000):
    """The solution that sums to 0, of the equations of one connected group."""
    n = len(deg)

    def apply(x):
        return deg * x - np.bincount(ia, weights=x[ib], minlength=n) - np.bincount(ib, weights=x[ia], minlength=n)

    x = np.zeros(n)
    r = b - apply(x)
    p = r.copy()
    rs = r @ r
    for _ in range(max_iter):
        if np.sqrt(rs) < tol * max(1.0, np.abs(b).max()):
            return x - x.mean()
        ap = apply(p)
        alpha = rs / (p @ ap)
        x += alpha * p
        r -= alpha * ap
        rs_new = r @ r
        p = r + (rs_new / rs) * p
        rs = rs_new
    raise RuntimeError(f"no ratings within {max_iter} steps")


def adjusted_ratings(team_games: DataFrame) -> DataFrame:
    """Opponent-adjusted ratings: least-squares points margins, summing to 0 per connected group."""
    prepared = _games_with_component(team_games).select(*SEASON, "component", "team_a", "team_b", "a_pts", "b_pts")
    share_package_path(prepared.sparkSession)
    return prepared.groupBy(*SEASON, "component").applyInPandas(lambda pdf: _least_squares(pdf), ADJUSTED_SCHEMA)


SIMILAR_SCHEMA = ("Gender string, Year string, Division string, Team string, other_Division string, "
                  "other_Team string, distance double, rank int")


def _nearest(pdf: pd.DataFrame, k: int = 3) -> pd.DataFrame:
    queries = pdf[pdf["_role"] == "q"]
    refs = pdf[pdf["_role"] == "r"].sort_values(["Team", "Division"], kind="mergesort")
    if queries.empty or refs.empty:
        return pd.DataFrame(columns=[c.split()[0] for c in SIMILAR_SCHEMA.split(", ")])
    qv = np.stack(queries["_z"].to_numpy())
    rv = np.stack(refs["_z"].to_numpy())
    dist = np.sqrt(((qv[:, None, :] - rv[None, :, :]) ** 2).sum(axis=2))
    same = (queries["Team"].to_numpy()[:, None] == refs["Team"].to_numpy()[None, :]) & (
        queries["Division"].to_numpy()[:, None] == refs["Division"].to_numpy()[None, :])
    dist = np.where(same, np.inf, dist)
    out = []
    ref_team = refs["Team"].to_numpy()
    ref_div = refs["Division"].to_numpy()
    for i, (gender, year, div, team) in enumerate(zip(queries["Gender"], queries["Year"],
                                                       queries["Division"], queries["Team"])):
        # Refs are sorted by (Team, Division), so a stable sort on distance breaks ties that way.
        order = np.argsort(dist[i], kind="mergesort")[:k]
        for rank, j in enumerate(order, start=1):
            if np.isfinite(dist[i, j]):
                out.append((gender, year, div, team, ref_div[j], ref_team[j], float(dist[i, j]), rank))
    return pd.DataFrame(out, columns=[c.split()[0] for c in SIMILAR_SCHEMA.split(", ")])


def similar_teams(season_stats: DataFrame, k: int = 3, block_size: int = 512) -> DataFrame:
    """For each team-season, the ``k`` teams of the same gender and season with the closest profile.

    The ten ratings are standardised within the gender-season. Each group's teams are split into
    blocks of about ``block_size``; a task gets one block of teams to answer plus the group's
    standardised vectors, and keeps only the ``k`` best per team, so no pair list is written out
    and no task holds more than one block's distance matrix.
    """
    cols = [F.col(f"`{r}`") for r in RATINGS]
    cond = None
    for c in cols:
        cond = c.isNotNull() if cond is None else cond & c.isNotNull()
    rated = season_stats.where(cond).select("Gender", "Year", "Division", "Team", *cols)
    moments = rated.groupBy(*SEASON).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(f"`{r}`").alias(f"_m{i}") for i, r in enumerate(RATINGS)],
        *[F.stddev_pop(f"`{r}`").alias(f"_s{i}") for i, r in enumerate(RATINGS)],
    )
    z = [
        F.when(F.col(f"_s{i}") == 0, F.lit(0.0)).otherwise((F.col(f"`{r}`") - F.col(f"_m{i}")) / F.col(f"_s{i}"))
        for i, r in enumerate(RATINGS)
    ]
    blocks = F.greatest(F.ceil(F.col("_n") / block_size), F.lit(1)).cast("int")
    vectors = rated.join(moments, SEASON).select(
        *SEASON, "Division", "Team", F.array(*z).alias("_z"), blocks.alias("_blocks"))
    queries = vectors.select(
        *SEASON, "Division", "Team", "_z", F.lit("q").alias("_role"),
        F.pmod(F.hash("Team", "Division"), F.col("_blocks")).alias("_block"))
    refs = vectors.select(
        *SEASON, "Division", "Team", "_z", F.lit("r").alias("_role"),
        F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block"))
    both = queries.unionByName(refs)
    share_package_path(both.sparkSession)
    return both.groupBy(*SEASON, "_block").applyInPandas(lambda pdf: _nearest(pdf, k), SIMILAR_SCHEMA)
