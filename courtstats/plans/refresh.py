"""Whole-season rebuilds: compact the play files, and refresh every cleaned table and report.

``season_refresh`` is one application that reads the game files (a CSV game tree or stored line
tables), writes each cleaned table once, reads it back for the jobs that depend on it (so a lost
executor recomputes from the written table, not from the raw files), and writes the reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtstats.functions.paths import with_path_fields
from courtstats.operators import assists, features, games, ratings, shots
from courtstats.schemas import PLAY_LINES_SCHEMA
from courtstats.sources.game_tree import read_tree_tables
from courtstats.sources.lines import LINE_TABLES, current_lines, read_line_table
from courtstats.sources.sinks import EXACT_CSV, append_parquet, write_report_csv

COMPACT_COLUMNS = ["Gender", "Year", "Division", "File_Team"] + [f.name for f in PLAY_LINES_SCHEMA.fields]


def compact_play_files(play_lines: DataFrame, path: str) -> None:
    """Write the current play lines as one Parquet table partitioned by Gender and Year.

    A rerun replaces the table. Rows stay spread over the tasks that already hold them (by file),
    sorted by file and line inside each task, so no season is funnelled into one task.
    """
    lines = with_path_fields(current_lines(play_lines)).select(*COMPACT_COLUMNS)
    (lines.sortWithinPartitions("Gender", "Year", "source_file", "line_no")
     .write.mode("overwrite").partitionBy("Gender", "Year").parquet(path))


def read_compacted_plays(spark: SparkSession, path: str) -> DataFrame:
    """The compacted play table, with Gender and Year read back as text."""
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in ["Division", "File_Team"]]
        + list(PLAY_LINES_SCHEMA.fields)
        + [T.StructField("Gender", T.StringType()), T.StructField("Year", T.StringType())]
    )
    return spark.read.schema(schema).parquet(path).select(*COMPACT_COLUMNS)


def load_lines(spark: SparkSession, source: str, layout: str = "tables") -> dict[str, DataFrame]:
    """The three line tables from stored Parquet tables (``tables``) or a CSV game tree (``tree``)."""
    if layout == "tree":
        return read_tree_tables(spark, source)
    return {name: read_line_table(spark, source, name) for name in LINE_TABLES}


def season_refresh(spark: SparkSession, source: str, output: str, layout: str = "tables",
                   win_year: str | None = "2017") -> DataFrame:
    """Ingest the game files and rebuild every cleaned table and report under ``output``.

    Order: team_games, plays, home_away and period_scores; then team_season_stats and
    league_summary; then the shot and assist reports and the win-prediction rows. Returns one row
    per written output with its row count, read back from what was written.
    """
    lines = load_lines(spark, source, layout)
    out = output.rstrip("/")
    written: dict[str, str] = {}

    def save(name: str, df: DataFrame) -> DataFrame:
        path = f"{out}/{name}"
        append_parquet(df, path, mode="overwrite")
        written[name] = path
        return spark.read.parquet(path)

    team_games = save("team_games", games.team_games(lines["box_lines"]))
    plays = save("plays", games.plays(lines["play_lines"]))
    home_away = save("home_away", games.home_away(lines["score_lines"]))
    save("period_scores", games.period_scores(lines["score_lines"]))
    stats = save("team_season_stats", ratings.team_season_stats(team_games))

    def report(name: str, df: DataFrame, single_file: bool = True, gzip: bool = True) -> None:
        path = f"{out}/reports/{name}"
        write_report_csv(df, path, gzip=gzip, single_file=single_file)
        written[f"{name} report"] = path

    report("team_season_stats", stats.orderBy("Year", "Gender", "Division"), gzip=False)
    report("league_summary", ratings.league_summary(stats), gzip=False)
    report("pps_by_action", shots.pps_by_action(plays))
    report("pps_by_shot_clock", shots.pps_by_shot_clock(plays))
    report("assists_by_action", assists.assists_by_action(plays))
    report("assists_by_player", assists.assists_by_player(plays))
    report("win_features", features.win_features(plays, team_games, stats, home_away, year=win_year),
           single_file=False)

    def count_of(name: str, path: str) -> DataFrame:
        if "/reports/" in path:
            df = spark.read.options(header=True, multiLine=True, **EXACT_CSV).csv(path)
        else:
            df = spark.read.parquet(path)
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("output"), F.lit(path).alias("path"), "rows")

    return reduce(DataFrame.unionByName, [count_of(n, p) for n, p in written.items()])
