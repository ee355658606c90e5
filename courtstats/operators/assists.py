"""Assist reports: shots matched to the same team's assists at the same clock second.

A match pairs a shot row (two jumpers, layup or dunk, any Status) with every ``Assist`` row of the
same Date, Seconds_Left, Division, Gender, Team and File_Team. Matching is many-to-many, so a miss
in the same second is credited too. A match key holds one team's plays at one clock second, so
a window over it is small: it carries the key's assists onto its shots in the same pass that
reads the plays, with no self-join of the plays table. Plays are shuffled by school: those of a game stay
together, which packs them far smaller than rows spread by match key. Plays that are placed so aren't shuffled again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtstats.operators.games import SCHOOL
from courtstats.session import share_package_path
from courtstats.schemas import ASSIST, ASSISTABLE_ACTIONS, FIELD_GOAL_ACTIONS, MADE, MISSED

MATCH_KEY = ["Date", "Seconds_Left", "Division", "Gender", "Team", "File_Team"]
PAIR_KEY = ["Gender", "Division", "Year", "Team", "ScoringPlayer", "AssistingPlayer"]


def _key_present() -> Column:
    cond = None
    for k in MATCH_KEY:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def assists_by_action(plays: DataFrame) -> DataFrame:
    """Shot counts and assisted share of made shots for each shot type.

    ``count_made``/``count_missed`` are kept only for actions with both above 0. ``TotalAssists``
    counts matches; ``PercentAssisted`` = TotalAssists / count_made (0 when count_made is 0) and can
    exceed 1.

    One pass: a window over each match key (one team's plays at one clock second) counts its
    assists onto every row, and a single aggregate per action sums made, missed and matches.
    """
    per_key = Window.partitionBy(*MATCH_KEY)
    plays = plays.repartition(*SCHOOL)
    assists_here = F.count_if(F.col("Action") == ASSIST).over(per_key)
    credited = F.when(F.col("Action").isin(*ASSISTABLE_ACTIONS) & _key_present(), assists_here).otherwise(0)
    counts = plays.select("Action", "Status", credited.alias("_matches")).groupBy("Action").agg(
        F.count_if(F.col("Status") == MADE).alias("_made"),
        F.count_if(F.col("Status") == MISSED).alias("_missed"),
        F.sum("_matches").cast("long").alias("TotalAssists"),
    )
    complete = (F.col("_made") > 0) & (F.col("_missed") > 0)
    made = F.when(complete, F.col("_made")).otherwise(F.lit(0)).cast("long")
    missed = F.when(complete, F.col("_missed")).otherwise(F.lit(0)).cast("long")
    kept = counts.where(complete | (F.col("TotalAssists") > 0))
    return kept.select(
        "Action",
        missed.alias("count_missed"),
        made.alias("count_made"),
        (made + missed).alias("attempts"),
        "TotalAssists",
        F.coalesce(F.try_divide(F.col("TotalAssists").cast("double"), made.cast("double")), F.lit(0.0))
        .alias("PercentAssisted"),
    )


def assist_pairs(plays: DataFrame) -> DataFrame:
    """Matches per Gender, Division, Year (the shot's), Team, scorer and passer.

    A window over each match key gathers its assisting players (a handful at one clock second)
    onto the key's shot rows; each shot then yields one row per assist row of its key.
    """
    per_key = Window.partitionBy(*MATCH_KEY)
    plays = plays.repartition(*SCHOOL)
    passers = F.collect_list(F.when(F.col("Action") == ASSIST, F.struct(F.col("Player").alias("p")))).over(per_key)
    shots = plays.select("Gender", "Division", "Year", "Team", "Action", "Player",
                         _key_present().alias("_keyed"), passers.alias("_passers"))
    shots = shots.where(F.col("Action").isin(*ASSISTABLE_ACTIONS) & F.col("_keyed"))
    matched = shots.select("Gender", "Division", "Year", "Team", F.col("Player").alias("ScoringPlayer"),
                           F.explode("_passers").alias("_a"))
    return matched.groupBy(*PAIR_KEY[:4], "ScoringPlayer", F.col("_a.p").alias("AssistingPlayer")).agg(
        F.count(F.lit(1)).alias("TotalAssists"))


def assists_by_player(plays: DataFrame, more_than: int = 50) -> DataFrame:
    """Passer and scorer pairs with more than ``more_than`` assists, most frequent first."""
    return (
        assist_pairs(plays)
        .where(F.col("TotalAssists") > more_than)
        .orderBy(F.col("TotalAssists").desc())
    )


def top_assist_pairs_per_team(plays: DataFrame, top: int = 3) -> DataFrame:
    """Each team's ``top`` most frequent pairs per season, ties at the boundary included."""
    w = Window.partitionBy("Gender", "Division", "Year", "Team").orderBy(F.col("TotalAssists").desc())
    return assist_pairs(plays).withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top)


def team_assist_share(plays: DataFrame) -> DataFrame:
    """Share of each team's made field goals that were assisted, per season."""
    made_fg = (F.col("Status") == MADE) & F.col("Action").isin(*FIELD_GOAL_ACTIONS)
    out = plays.groupBy("Gender", "Year", "Team").agg(
        F.count_if(made_fg).alias("made_fg"),
        F.count_if(F.col("Action") == ASSIST).alias("assists"),
    ).where((F.col("made_fg") > 0) | (F.col("assists") > 0))
    return out.withColumn(
        "assisted_share", F.try_divide(F.col("assists").cast("double"), F.col("made_fg").cast("double"))
    )


RANK_SCHEMA = "Gender string, Year string, Team string, Player string, rank double"


def _pagerank(edges: pd.DataFrame, damping: float = 0.85, tol: float = 1e-13, max_iter: int = 10000) -> pd.DataFrame:
    """Weighted PageRank of one team-season's passer -> scorer graph; dangling rank spreads evenly."""
    names = np.unique(np.concatenate([edges["AssistingPlayer"].to_numpy(), edges["ScoringPlayer"].to_numpy()]))
    n = len(names)
    src = np.searchsorted(names, edges["AssistingPlayer"].to_numpy())
    dst = np.searchsorted(names, edges["ScoringPlayer"].to_numpy())
    w = edges["TotalAssists"].to_numpy(dtype=float)
    out_w = np.bincount(src, weights=w, minlength=n)
    dangling = out_w == 0
    share = w / out_w[src]
    rank = np.full(n, 1.0 / n)
    for _ in range(max_iter):
        flow = np.bincount(dst, weights=rank[src] * share, minlength=n)
        new = (1 - damping) / n + damping * (flow + rank[dangling].sum() / n)
        done = np.abs(new - rank).max() < tol
        rank = new
        if done:
            break
    else:
        raise RuntimeError(f"no ranks within {max_iter} steps")
    first = edges.iloc[0]
    return pd.DataFrame({"Gender": first["Gender"], "Year": first["Year"], "Team": first["Team"],
                         "Player": names, "rank": rank})


def assist_network_rank(plays: DataFrame) -> DataFrame:
    """Weighted PageRank of each player in the team's passer-to-scorer network per season.

    Edges are summed in Spark; each team-season graph (bounded by its roster) is then ranked in
    one grouped pandas call.
    """
    edges = (
        assist_pairs(plays)
        .where(F.col("ScoringPlayer").isNotNull() & F.col("AssistingPlayer").isNotNull())
        .groupBy("Gender", "Year", "Team", "AssistingPlayer", "ScoringPlayer")
        .agg(F.sum("TotalAssists").alias("TotalAssists"))
    )
    share_package_path(edges.sparkSession)
    return edges.groupBy("Gender", "Year", "Team").applyInPandas(lambda pdf: _pagerank(pdf), RANK_SCHEMA)
