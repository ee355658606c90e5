"""Forecasts before and during games: no peeking at results, and the saved model applied alike in batch and stream."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from compare import as_multiset
from courtstats.operators.features import side_ratings
from courtstats.operators.forecast import pregame_forecast
from courtstats.operators.model import home_win_chance
from courtstats.plans import jobs
from courtstats.session import scratch_path
from courtstats.sources.lines import current_lines, read_line_table
from courtstats.streaming.sources import line_stream
from courtstats.streaming.win_probability import start_win_probability, win_probability_result

GAMES = "Gender string, Year string, Date string, team_a string, team_b string, home_team string, a_points long, b_points long"


def made_up_season(days, seed=6):
    """Games between eight teams of different strength, some in a neutral place, one without a readable date."""
    rng, rows = random.Random(seed), []
    for day in range(days):
        teams = rng.sample("ABCDEFGH", 8)
        for a, b in zip(teams[::2], teams[1::2]):
            a, b = sorted((a, b))
            home = rng.choice([a, b, a, b, None])
            margin = 6 * (ord(b) - ord(a)) + 4 * ((home == a) - (home == b)) + round(rng.gauss(0, 9)) or 1
            date = f"{11 + day // 28}/{1 + day % 28}/2016"
            rows.append(["Men", "2017", date, a, b, home, 70 + margin, 70])
    rows[5][2] = "soon"
    return rows


def forecasts(spark, rows):
    return {tuple(r)[2:5]: r.a_win_prob for r in pregame_forecast(spark.createDataFrame(rows, GAMES)).collect()}


def test_forecasts_learn_from_earlier_days_only(spark):
    rows = made_up_season(50)
    first = forecasts(spark, rows)
    assert len(first) == len(rows) and all(0 < p < 1 for p in first.values()) and forecasts(spark, rows) == first
    changed = [r[:6] + [r[7], r[6]] if k >= 80 else r for k, r in enumerate(rows)]  # from the 21st day on
    after = forecasts(spark, changed)
    same = {tuple(r[2:5]) for r in rows[:84]}
    assert {k for k in first if first[k] == after[k]} >= same and after != first
    loss = lambda p, r: -math.log(p if r[6] > r[7] else 1 - p)
    late = rows[80:]
    assert sum(loss(first[tuple(r[2:5])], r) for r in late) / len(late) < 0.6  # strengths are learned: chance has 0.69
    assert first["soon", rows[5][3], rows[5][4]] == 0.5
    assert forecasts(spark, []) == {}


@pytest.fixture(scope="module")
def fitted(spark, data_root):
    out, tables = scratch_path(spark, "fitted"), f"{data_root}/sf0.01"
    scored = jobs.run_win_probability_model(spark, tables, output=out)
    assert as_multiset(spark.read.parquet(f"{out}/scored").toPandas()) == as_multiset(scored.toPandas())
    return PipelineModel.load(f"{out}/model"), jobs.run_home_away(spark, tables), jobs.run_team_season_stats(spark, tables)


@pytest.mark.parametrize("batches", [1, 4])
def test_live_chances_equal_the_batch_model(spark, data_root, fitted, batches):
    model, home_away, stats = fitted
    lines = read_line_table(spark, f"{data_root}/sf0.01", "play_lines").where(F.col("source_file").contains("/2019/"))
    landing, out = scratch_path(spark, "landing"), scratch_path(spark, "live")
    parts = lines.withColumn("part", F.ntile(batches).over(_by_arrival()))
    for part in range(1, batches + 1):
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{landing}/part={part}")
    start_win_probability(line_stream(spark, landing, "play_lines", max_files_per_trigger=1), model, home_away, stats,
                          "2019", f"{out}/sink", f"{out}/checkpoint").awaitTermination()
    live = win_probability_result(spark, f"{out}/sink")

    plays = current_lines(lines).select(
        F.split("source_file", "/").alias("p"), "source_file", "line_no", "Period", "TimeLeft", "Score").toPandas()
    last = {}
    minutes = {"1st Period": 30, "2nd Period": 20, "1st Half": 20, "3rd Period": 10}
    for r in plays.sort_values("line_no").itertuples():
        score, clock = (r.Score or "").split("-"), r.TimeLeft.split(":")
        if len(score) == 2 and all(x.isdigit() for x in score) and len(clock) == 2 and all(x.isdigit() for x in clock):
            last[r.source_file] = (r.line_no, 60 * int(clock[0]) + int(clock[1]) + 60 * minutes.get(r.Period, 0),
                                   int(score[1]), int(score[0]))
    expected = spark.createDataFrame([(f.split("/")[-6], f.split("/")[-2].replace(".", "/"), *s) for f, s in last.items()],
                                     "Gender string, Date string, line_no int, Seconds_Left int, Home_Score int, Away_Score int")
    key = ["Gender", "Date", "line_no", "Seconds_Left", "Home_Score", "Away_Score"]
    got = live.toPandas()
    assert len(got) > 20 and set(got[key].itertuples(index=False, name=None)) <= set(expected.toPandas().itertuples(index=False, name=None))
    rated = live.drop("win_prob").join(side_ratings(stats, "Home"), ["Gender", "Division", "Year", "Home_Team"]).join(
        side_ratings(stats, "Away"), ["Gender", "Division", "Year", "Away_Team"]).withColumn(
        "Home_Margin", F.col("Home_Score") - F.col("Away_Score"))
    assert as_multiset(home_win_chance(rated, model).select(live.columns).toPandas()) == as_multiset(got)


def _by_arrival():
    from pyspark.sql import Window

    return Window.orderBy("arrived_at", "source_file", "line_no")
