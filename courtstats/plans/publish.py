"""Publishing reports for dashboards: one CSV file each, under a name that stays, and a manifest of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstats.operators import assists, ratings, shots
from courtstats.session import written
from courtstats.sources.sinks import publish_csv, read_csv


def publish_reports(team_games: DataFrame, plays: DataFrame, folder: str) -> DataFrame:
    """Publish six reports in ``folder`` and return the manifest: ``report, compression, rows`` for each.

    Team reports are plain text, shot and assist reports gzip. Every file replaces the last run's, empty ones
    included. ``rows`` is counted in the published file, so a manifest never names rows that didn't arrive. The
    manifest is published last, as ``manifest.csv``.
    """
    stats = written(ratings.team_season_stats(team_games), "season-stats")
    season = ["Year", "Gender", "Division"]
    reports = {
        "team_season_stats": stats.orderBy(*season, "Team"),
        "league_summary": ratings.league_summary(stats).orderBy(*season),
        "pps_by_action": shots.pps_by_action(plays).orderBy("Action"),
        "pps_by_shot_clock": shots.pps_by_shot_clock(plays).orderBy("Shot_Clock"),
        "assists_by_action": assists.assists_by_action(plays).orderBy("Action"),
        "assists_by_player": assists.assists_by_player(plays).orderBy(F.col("TotalAssists").desc(), *[
            c for c in assists.assists_by_player(plays).columns if c != "TotalAssists"]),
    }
    lines = []
    for name, report in reports.items():
        gzip = name not in ("team_season_stats", "league_summary")
        file = f"{folder.rstrip('/')}/{name}.csv{'.gz' if gzip else ''}"
        publish_csv(report, file, gzip)
        lines.append(read_csv(report, file).agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("report"), F.lit("gzip" if gzip else "none").alias("compression"), "rows"))
    manifest = written(reduce(DataFrame.unionByName, lines), "manifest")
    publish_csv(manifest.orderBy("report"), f"{folder.rstrip('/')}/manifest.csv", gzip=False)
    return manifest
