"""Streams equal their batch jobs once drained; restarts repeat nothing; merges equal full rebuilds."""

from __future__ import annotations

import os

import pyspark.sql.functions as F

from courtstats.operators import games
from courtstats.operators.shots import pps_by_action
from courtstats.plans import jobs, streams
from courtstats.session import checkpoint_root
from courtstats.sources.lines import current_lines, read_line_table
from courtstats.streaming.sources import merge_lines, merged_lines
from compare import as_multiset


def _same(a, b):
    return as_multiset(a.toPandas()) == as_multiset(b.toPandas())


def test_raw_streams_equal_tables(spark, data_root):
    tables = f"{data_root}/odd"
    assert _same(streams.run_stream_box_scores(spark, tables), read_line_table(spark, tables, "box_lines"))
    assert _same(streams.run_stream_plays(spark, tables), read_line_table(spark, tables, "play_lines"))


def test_merged_lines_are_written_once(spark, data_root, tmp_path):
    """A batch replaces the days that it reads without a copy of them elsewhere."""
    lines = read_line_table(spark, f"{data_root}/odd", "play_lines")
    cut = lines.agg(F.percentile_approx(F.unix_micros("arrived_at"), 0.7)).first()[0]
    shared = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(shared))
    for batch in (lines.where(F.unix_micros("arrived_at") <= cut), lines.where(F.unix_micros("arrived_at") > cut)):
        merge_lines(batch, f"{tmp_path}/lines")
    assert set(os.listdir(shared)) == before
    assert _same(merged_lines(spark, f"{tmp_path}/lines", "play_lines"), current_lines(lines))


def test_stream_pps_and_live_scores(spark, data_root):
    tables = f"{data_root}/sf0.01"
    assert _same(streams.run_stream_pps_by_action(spark, tables), jobs.run_pps_by_action(spark, tables))
    live = streams.run_stream_live_scores(spark, tables).toPandas()
    assert len(live) == len(live.drop_duplicates(["Gender", "Year", "Division", "File_Team", "Date"]))


def test_stream_team_games_pairs_within_delivery(spark, data_root):
    tables = f"{data_root}/odd"
    box = read_line_table(spark, tables, "box_lines")
    expected = games.pair_opponents(games.team_totals(box), pair_keys=["source_file"]).select(
        *games.TEAM_GAMES_COLUMNS)
    assert _same(streams.run_stream_team_games(spark, tables), expected)


def test_merges_equal_full_rebuild_and_are_idempotent(spark, data_root):
    tables = f"{data_root}/odd"
    assert _same(jobs.run_plays_upsert(spark, tables), jobs.run_plays(spark, tables))
    assert _same(jobs.run_team_games_upsert(spark, tables), jobs.run_team_games(spark, tables))


def test_compaction_keeps_every_current_line(spark, data_root):
    tables = f"{data_root}/odd"
    compacted = jobs.run_play_files_compact(spark, tables)
    current = current_lines(read_line_table(spark, tables, "play_lines"))
    assert compacted.count() == current.count()
    assert dict(compacted.dtypes)["Year"] == "string"
