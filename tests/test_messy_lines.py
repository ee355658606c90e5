"""Malformed clocks, quoted team names, tables in folders, and long chains. All lines are made up here."""

from __future__ import annotations

from pyspark.sql import functions as F

from courtstats.functions.clock import elapsed_seconds, seconds_left
from courtstats.functions.graph import connected_components
from courtstats.operators.games import first_cell
from courtstats.plans import jobs, streams


def test_a_huge_clock_is_null(spark):
    rows = spark.createDataFrame([("1st Half", "40000000:00"), ("2nd Half", "01:05")], "p string, t string")
    got = rows.select(seconds_left(F.col("p"), F.col("t")), elapsed_seconds(F.col("p"), F.col("t"))).collect()
    assert [tuple(r) for r in got] == [(None, None), (65, 2335)]


def test_team_cells_lose_their_quoting(spark):
    rows = spark.createDataFrame([('"St. ""X"" Tech",40,50',), (",40,50",), ("Yale,1,2",)], "line string")
    assert [r[0] for r in rows.select(first_cell(F.col("line"))).collect()] == ['St. "X" Tech', "", "Yale"]


def test_a_stream_reads_a_table_stored_as_part_files(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    spark.read.parquet(f"{source}/play_lines.parquet").repartition(3).write.parquet(f"{tmp_path}/play_lines.parquet")
    one, many = (streams.run_stream_live_scores(spark, folder) for folder in (source, str(tmp_path)))
    assert one.count() > 0 and one.exceptAll(many).count() == many.exceptAll(one).count() == 0


def test_a_long_chain_gets_one_label(spark):
    links = spark.range(150).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    labels = connected_components(links, [], "a", "b")
    assert labels.count() == 151 and labels.select("component").distinct().collect() == [(0,)]


def test_ingest_appends_what_it_returns(spark, data_root):
    games = jobs.run_team_games(spark, f"{data_root}/sf0.001")
    assert games.inputFiles() and all(f.endswith(".gz.parquet") for f in games.inputFiles())
