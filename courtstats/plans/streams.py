"""Bounded runs of the streaming jobs over a folder of stored line tables.

Each function starts its stream on the tables as arriving files, drains what has arrived
(``availableNow``), and returns the result read from the sink. Sinks and checkpoints go to a fresh
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from courtstats.plans import jobs
from courtstats.session import scratch_path, written
from courtstats.streaming import jobs as stream_jobs
from courtstats.streaming import win_probability
from courtstats.streaming.sources import table_stream


def _drain(*queries) -> None:
    for query in queries:
        query.awaitTermination()


def run_stream_box_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw box score lines, streamed beside the play lines in one application."""
    out = scratch_path(spark, "stream_raw")
    box, plays = stream_jobs.start_raw_streams(table_stream(spark, tables_dir, "box_lines"),
                                              table_stream(spark, tables_dir, "play_lines"),
                                              f"{out}/sink", f"{out}/checkpoint")
    _drain(box, plays)
    return spark.read.parquet(f"{out}/sink/box_lines")


def run_stream_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw play-by-play lines, streamed beside the box score lines in one application."""
    out = scratch_path(spark, "stream_raw")
    box, plays = stream_jobs.start_raw_streams(table_stream(spark, tables_dir, "box_lines"),
                                              table_stream(spark, tables_dir, "play_lines"),
                                              f"{out}/sink", f"{out}/checkpoint")
    _drain(box, plays)
    return spark.read.parquet(f"{out}/sink/play_lines")


def run_stream_team_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream_team_games")
    _drain(stream_jobs.start_lines_stream(table_stream(spark, tables_dir, "box_lines"),
                                          f"{out}/sink", f"{out}/checkpoint"))
    return stream_jobs.team_games_stream_result(spark, f"{out}/sink")


def run_stream_plays_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream_plays_clean")
    _drain(stream_jobs.start_lines_stream(table_stream(spark, tables_dir, "play_lines"),
                                          f"{out}/sink", f"{out}/checkpoint"))
    return stream_jobs.plays_stream_result(spark, f"{out}/sink")


def run_stream_pps_by_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream_pps")
    _drain(stream_jobs.start_pps_stream(table_stream(spark, tables_dir, "play_lines"),
                                          f"{out}/sink", f"{out}/checkpoint"))
    return stream_jobs.pps_stream_result(spark, f"{out}/sink")


def run_stream_live_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream_live_scores")
    _drain(stream_jobs.start_live_scores(table_stream(spark, tables_dir, "play_lines"),
                                         f"{out}/sink", f"{out}/checkpoint"))
    return stream_jobs.live_scores_result(spark, f"{out}/sink")


def run_stream_arrivals_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream_arrivals")
    streams = {"box": table_stream(spark, tables_dir, "box_lines"),
               "plays": table_stream(spark, tables_dir, "play_lines"),
               "score": table_stream(spark, tables_dir, "score_lines")}
    _drain(stream_jobs.start_arrivals_hourly(streams, f"{out}/sink", f"{out}/checkpoint"))
    return stream_jobs.arrivals_hourly_result(spark, f"{out}/sink")


def run_stream_late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream_late_files")
    streams = {"box": table_stream(spark, tables_dir, "box_lines"),
               "plays": table_stream(spark, tables_dir, "play_lines")}
    _drain(stream_jobs.start_late_files(streams, f"{out}/sink", f"{out}/checkpoint"))
    return stream_jobs.late_files_result(spark, f"{out}/sink")


def run_stream_play_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream_play_quarantine")
    _drain(stream_jobs.start_play_quarantine(table_stream(spark, tables_dir, "play_lines"),
                                             f"{out}/sink", f"{out}/checkpoint"))
    return stream_jobs.play_quarantine_result(spark, f"{out}/sink")


def run_stream_win_probability(spark: SparkSession, tables_dir: str, test_year: str = "2019") -> DataFrame:
    """Live chances of a home win in ``test_year``, by the model fitted on the other seasons beforehand."""
    out = scratch_path(spark, "stream_win_probability")
    jobs.run_win_probability_model(spark, tables_dir, test_year, f"{out}/fitted")
    _drain(win_probability.start_win_probability(
        table_stream(spark, tables_dir, "play_lines"), PipelineModel.load(f"{out}/fitted/model"),
        written(jobs.run_home_away(spark, tables_dir), "home-away"),
        written(jobs.run_team_season_stats(spark, tables_dir), "season-stats"), test_year, f"{out}/sink", f"{out}/checkpoint"))
    return win_probability.win_probability_result(spark, f"{out}/sink")
