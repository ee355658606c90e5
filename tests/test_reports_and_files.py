"""What stands in files: the game tree's stream, published reports, report order, line scores and stints.

Teams, players, lines and odd texts are made up for the tests.
"""

from __future__ import annotations

import csv
import gzip
import os

import pytest

from courtstats.operators import assists, gameflow, games
from courtstats.plans import jobs, publish
from courtstats.schemas import PLAY_LINES_SCHEMA
from courtstats.session import LINES_CONF
from courtstats.sources.lines import read_line_table
from courtstats.sources.sinks import publish_csv, read_csv

ODD_TEXTS = ["a,b", 'say "hi"', "two\nlines", "two\r\nlines", " outer space ", "back\\slash", 'end\\"', "x|y", "é 中", "'", "\ttab"]


def add_game(root, team, columns, rows, name):
    folder = f"{root}/Men/2017/D1/{team}/01.15.2017"
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as f:
        csv.writer(f, lineterminator="\n").writerows([columns, *rows])


@pytest.mark.parametrize("zipped", [False, True])
def test_published_file_reads_back_exactly_and_is_replaced(spark, tmp_path, zipped):
    file = f"{tmp_path}/reports/teams.csv"
    rows = [(text, k, None) for k, text in enumerate(ODD_TEXTS)] + [(None, 99, 0.5)]
    table = spark.createDataFrame(rows, "Team string, n int, share double")
    publish_csv(table.limit(2), file, zipped)
    publish_csv(table.repartition(3).orderBy("n"), file, zipped)
    assert {f for f in os.listdir(f"{tmp_path}/reports") if f[0] != "."} == {"teams.csv"}
    with (gzip.open if zipped else open)(file, "rt", newline="") as f:
        assert [r[1] for r in csv.reader(f)] == ["n", *map(str, range(len(ODD_TEXTS))), "99"]
    if not zipped:
        assert sorted(map(tuple, read_csv(table, file).collect()), key=lambda r: r[1]) == rows


def test_reports_published_and_counted(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.01"
    team_games, plays = (job(spark, tables) for job in (jobs.run_team_games, jobs.run_plays))
    manifest = {r.report: (r.compression, r.rows) for r in publish.publish_reports(team_games, plays, str(tmp_path)).collect()}
    assert manifest["team_season_stats"] == ("none", team_games.select("Gender", "Year", "Division", "Team").distinct().count())
    assert manifest["league_summary"] == ("none", team_games.select("Gender", "Year", "Division").distinct().count())
    assert manifest["pps_by_shot_clock"][0] == manifest["assists_by_player"][0] == "gzip" and len(manifest) == 6
    again = publish.publish_reports(team_games, plays, str(tmp_path)).collect()
    assert {r.report: (r.compression, r.rows) for r in again} == manifest
    none = publish.publish_reports(team_games.where("false"), plays.where("false"), str(tmp_path)).collect()
    assert {r.report: r.rows for r in none if r.report != "assists_by_action"} == dict.fromkeys(
        manifest.keys() - {"assists_by_action"}, 0)


def test_reports_keep_their_order_when_partitions_are_not_merged(spark, data_root):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        clock = [r.Shot_Clock for r in jobs.run_pps_by_shot_clock(spark, f"{data_root}/sf0.01").collect()]
        assert clock == sorted(clock) and len(clock) > 20
        pairs = [r.TotalAssists for r in jobs.run_assists_by_player(spark, f"{data_root}/sf0.1").collect()]
        assert pairs == sorted(pairs, reverse=True)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_line_scores_with_quoted_cells(spark):
    path = "/g/Men/2017/D1/A/01.15.2017/Score.csv"
    text = [',"1st Half",2nd Half,"Total"', '"A, ""B""","28", 3 ,31\r', "C,x,,9"]
    lines = spark.createDataFrame([(path, n, None, t) for n, t in enumerate(text, 1)],
                                  "source_file string, line_no int, arrived_at timestamp, text string").selectExpr(
        "source_file", "line_no", "timestamp '2017-01-16' AS arrived_at", "text")
    got = {(r.Team, r.Side, r.Period): r.Points for r in games.period_scores(lines).collect()}
    assert got == {('A, "B"', "away", "1st Half"): 28, ('A, "B"', "away", "2nd Half"): 3,
                   ("C", "home", "1st Half"): None, ("C", "home", "2nd Half"): None}


def play_lines(spark, rows):
    """Lines of one file from (team, player, status, action, clock, lineup)."""
    path, lines = "/g/Men/2017/D1/A/01.15.2017/p.csv", []
    for n, (team, player, status, action, clock, lineup) in enumerate(rows, 2):
        lines.append({"source_file": path, "line_no": n, "Period": "1st Half", "TimeLeft": clock, "Team": team,
                      "Player": player, "Status": status, "Action": action, "Lineup": lineup})
    return spark.createDataFrame(lines, PLAY_LINES_SCHEMA).selectExpr(
        "* EXCEPT (arrived_at)", "timestamp '2017-01-16' AS arrived_at")


def test_stints_from_the_first_known_lineup(spark):
    rows = [("A", "a1", "made", "Layup", "19:00", None), ("B", "b1", "made", "Three Point Jumper", "18:00", "b1 | b2"),
            ("A", "a1", "made", "Layup", "17:00", "a1| a2 ")]
    got = {(r.Team, r.Player): (r.minutes, r.plus_minus) for r in gameflow.player_stints(play_lines(spark, rows)).collect()}
    assert got == {("A", "a1"): (3.0, 1), ("A", "a2"): (3.0, 1), ("B", "b1"): (3.0, -1), ("B", "b2"): (3.0, -1)}
    rows[2:2] = [("A", "a2 ", None, "Leaves Game", "17:30", None), ("A", "a3", None, "Enters Game", "17:30", None)]
    got = {(r.Team, r.Player): (r.start_seconds, r.end_seconds, r.plus_minus)
           for r in gameflow.player_stints(play_lines(spark, rows)).collect()}
    assert got[("A", "a2")] == (0, 150, -1) and got[("A", "a3")] == (150, 180, 2) and got[("A", "a1")] == (0, 180, 1)


def test_stints_send_lines_once_and_join_nothing(spark):
    rows = [("A", "a1", "made", "Layup", "19:00", "a1 | a2"), ("B", "b1", None, "Enters Game", "18:00", None)]
    plan = gameflow.player_stints(play_lines(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_plays_and_their_assists_are_shuffled_once(spark):
    rows = [("A", "a1", "made", "Layup", "19:00", None), ("A", "a2", None, "Assist", "19:00", None)]
    pairs = assists.assist_pairs(games.plays(play_lines(spark, rows).fillna("01/15/2017", "Date")))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the lines, and the sums of each pair
    assert [(r.ScoringPlayer, r.AssistingPlayer, r.TotalAssists) for r in pairs.collect()] == [("a1", "a2", 1)]


def test_stored_plays_are_shuffled_by_school_for_assist_reports(spark, tmp_path):
    rows = [("A", "a1", "made", "Layup", "19:00", None), ("A", "a2", None, "Assist", "19:00", None)]
    games.plays(play_lines(spark, rows).fillna("01/15/2017", "Date")).write.parquet(f"{tmp_path}/plays")
    stored = spark.read.parquet(f"{tmp_path}/plays")
    for report, exchanges in ((assists.assist_pairs(stored), 2), (assists.assists_by_action(stored), 2)):
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == exchanges and "Exchange hashpartitioning(Date" not in plan
        assert [r.TotalAssists for r in report.collect()] == [1]


def test_large_tables_of_lines_are_handled_in_small_parts(spark, data_root):
    session, own = spark.newSession(), spark.newSession()
    own.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "48m")
    for s in (session, own):
        read_line_table(s, f"{data_root}/sf0.001", "play_lines")
    sizes = lambda s: [s.conf.get(key) for key in LINES_CONF]
    assert sizes(session) == ["8m", "16m", "1000"] and sizes(own) == ["8m", "48m", "1000"]
