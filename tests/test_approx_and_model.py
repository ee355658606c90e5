"""Approximate aggregates against exact answers, and the win model against its quality bar."""

from __future__ import annotations

import numpy as np

from courtstats.plans import jobs


def _rank_ok(values, q, answer, n):
    values = np.sort(values)
    positions = np.nonzero(values == answer)[0]
    return len(positions) and any(abs((p + 1) - q * n) <= 0.01 * n + 1 for p in positions)


def test_distinct_players_within_five_percent(spark, data_root):
    tables = f"{data_root}/odd"
    got = jobs.run_distinct_players_approx(spark, tables).toPandas().set_index(["Gender", "Year", "Team"])
    plays = jobs.run_plays(spark, tables).toPandas()
    named = plays[plays.Player.notna() & (plays.Player != "TEAM")]
    exact = named.groupby(["Gender", "Year", "Team"])["Player"].nunique()
    assert len(exact) == len(got)
    for key, n in exact.items():
        assert abs(got.loc[key, "players_approx"] - n) <= 0.05 * n


def test_margin_quantiles_are_ranked_values(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = jobs.run_margin_quantiles_approx(spark, tables).toPandas()
    plays = jobs.run_plays(spark, tables).toPandas()
    rows = plays[plays.Home_Margin.notna() & plays.Seconds_Left.between(0, 2399)]
    rows = rows.assign(minute_left=(rows.Seconds_Left // 60).astype(int))
    for r in got.itertuples():
        values = rows[(rows.Gender == r.Gender) & (rows.minute_left == r.minute_left)].Home_Margin.to_numpy()
        assert r.n == len(values)
        for q, answer in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(values, q, answer, len(values))


def test_pace_quantiles_are_ranked_values(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = jobs.run_pace_quantiles_approx(spark, tables).toPandas()
    pace = jobs.run_game_pace(spark, tables).toPandas().dropna(subset=["pace"])
    for r in got.itertuples():
        values = pace[(pace.Gender == r.Gender) & (pace.Year == r.Year) & (pace.Division == r.Division)].pace.to_numpy()
        assert r.n == len(values)
        for q, answer in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(values, q, answer, len(values))


def test_win_model_beats_the_base_rate(spark, data_root):
    tables = f"{data_root}/sf0.1"
    scored = jobs.run_win_probability_model(spark, tables).toPandas()
    assert len(scored) > 0 and scored.win_prob.between(0, 1).all()
    y, p = scored.Home_Team_Win.to_numpy(), scored.win_prob.to_numpy()
    order = np.argsort(p)
    ranks = np.empty(len(p))
    ranks[order] = np.arange(1, len(p) + 1)
    pos = y == 1
    auc = (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())
    assert auc >= 0.70
    eps = 1e-12
    logloss = -np.mean(y * np.log(p + eps) + (1 - y) * np.log(1 - p + eps))
    base = y.mean()
    base_loss = -np.mean(y * np.log(base) + (1 - y) * np.log(1 - base))
    assert logloss < base_loss
