"""Elo, least-squares ratings, PageRank and nearest profiles against brute-force versions."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd

from courtstats.operators import assists, ratings, schedule, strength
from courtstats.plans import jobs


def _games(spark, tables):
    return schedule.distinct_games(jobs.run_team_games(spark, tables)).toPandas()


def test_elo_matches_sequential_replay(spark, data_root):
    tables = f"{data_root}/odd"
    got = jobs.run_elo_ratings(spark, tables).toPandas().set_index(["Gender", "Year", "Team"])
    games = _games(spark, tables)
    games["_day"] = pd.to_datetime(games["Date"], format="%m/%d/%Y", errors="coerce")
    games = games[games["_day"].notna()]
    expected = {}
    for (gender, year), season in games.groupby(["Gender", "Year"]):
        season = season.assign(_nt=season["Time"].isna(), _t=season["Time"].fillna(""))
        season = season.sort_values(["_day", "_nt", "_t", "team_a", "team_b"], kind="mergesort")
        r, n = {}, {}
        for a, b, pa, pb in season[["team_a", "team_b", "a_pts", "b_pts"]].itertuples(index=False):
            ra, rb = r.get(a, 1500.0), r.get(b, 1500.0)
            e = 1 / (1 + 10 ** ((rb - ra) / 400))
            s = 1.0 if pa > pb else 0.5 if pa == pb else 0.0
            r[a], r[b] = ra + 20 * (s - e), rb - 20 * (s - e)
            n[a], n[b] = n.get(a, 0) + 1, n.get(b, 0) + 1
        for t in r:
            expected[(gender, year, t)] = (n[t], r[t])
    assert len(got) == len(expected)
    for key, (n, elo) in expected.items():
        assert got.loc[key, "games"] == n
        assert abs(got.loc[key, "elo"] - elo) < 1e-9


def test_adjusted_ratings_solve_least_squares(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = jobs.run_adjusted_ratings(spark, tables).toPandas()
    games = _games(spark, tables)
    for (gender, year), season in games.groupby(["Gender", "Year"]):
        teams = sorted(set(season["team_a"]) | set(season["team_b"]))
        idx = {t: i for i, t in enumerate(teams)}
        rows = np.zeros((len(season), len(teams)))
        for k, (a, b) in enumerate(zip(season["team_a"], season["team_b"])):
            rows[k, idx[a]], rows[k, idx[b]] = 1, -1
        margin = (season["a_pts"] - season["b_pts"]).to_numpy(float)
        # Minimum-norm least squares; per connected group this sums to 0 like the job's answer.
        solution = np.linalg.lstsq(rows, margin, rcond=None)[0]
        mine = got[(got.Gender == gender) & (got.Year == year)].set_index("Team")
        residual = lambda r: np.sum((rows @ r - margin) ** 2)
        job = np.array([mine.loc[t, "rating"] for t in teams])
        assert abs(residual(job) - residual(solution)) <= 1e-6 * max(1.0, residual(solution))


def test_pagerank_fixed_point(spark, data_root):
    tables = f"{data_root}/sf0.01"
    plays = jobs.run_plays(spark, tables)
    ranks = assists.assist_network_rank(plays).toPandas()
    pairs = assists.assist_pairs(plays).toPandas().dropna(subset=["ScoringPlayer", "AssistingPlayer"])
    for (gender, year, team), edges in pairs.groupby(["Gender", "Year", "Team"]):
        w = edges.groupby(["AssistingPlayer", "ScoringPlayer"])["TotalAssists"].sum()
        mine = ranks[(ranks.Gender == gender) & (ranks.Year == year) & (ranks.Team == team)].set_index("Player")["rank"]
        names = sorted(set(edges.AssistingPlayer) | set(edges.ScoringPlayer))
        assert sorted(mine.index) == names and abs(mine.sum() - 1) < 1e-9
        out = w.groupby(level=0).sum()
        n = len(names)
        for v in names:
            inflow = sum(mine[u] * wt / out[u] for (u, x), wt in w.items() if x == v)
            dangling = sum(mine[u] for u in names if u not in out.index) / n
            assert abs(mine[v] - (0.15 / n + 0.85 * (inflow + dangling))) < 1e-9


def test_similar_teams_brute_force(spark, data_root):
    tables = f"{data_root}/sf0.01"
    stats = jobs.run_team_season_stats(spark, tables)
    got = strength.similar_teams(stats, block_size=7).toPandas()
    cols = ["ORtg", "DRtg", "NetRtg", "OREB%", "DREB%", "FT%", "FTr", "3PAr", "STL%", "BLK%"]
    pdf = stats.toPandas().dropna(subset=cols)
    expected = []
    for (gender, year), grp in pdf.groupby(["Gender", "Year"]):
        z = grp[cols].to_numpy(float)
        sd = z.std(axis=0)
        z = np.where(sd == 0, 0.0, (z - z.mean(axis=0)) / np.where(sd == 0, 1, sd))
        keys = list(zip(grp.Division, grp.Team))
        for i, (div, team) in enumerate(keys):
            others = sorted((float(np.linalg.norm(z[i] - z[j])), keys[j][1], keys[j][0])
                            for j in range(len(keys)) if j != i)
            for rank, (d, ot, od) in enumerate(others[:3], start=1):
                expected.append((gender, year, div, team, od, ot, rank, d))
    mine = {(r.Gender, r.Year, r.Division, r.Team, r.rank): (r.other_Division, r.other_Team, r.distance)
            for r in got.itertuples()}
    assert len(mine) == len(expected)
    for gender, year, div, team, od, ot, rank, d in expected:
        m = mine[(gender, year, div, team, rank)]
        assert abs(m[2] - d) < 1e-9
        assert (m[0], m[1]) == (od, ot) or abs(m[2] - d) < 1e-12


def test_connected_components_split_leagues(spark, data_root):
    from courtstats.functions.graph import connected_components

    games = schedule.distinct_games(jobs.run_team_games(spark, f"{data_root}/sf0.01"))
    labels = connected_components(games, ["Gender", "Year"], "team_a", "team_b").toPandas()
    pdf = games.toPandas()
    for (gender, year), season in pdf.groupby(["Gender", "Year"]):
        parent = {}

        def find(x):
            while parent.setdefault(x, x) != x:
                x = parent[x]
            return x
        for a, b in zip(season.team_a, season.team_b):
            parent[find(a)] = find(b)
        mine = labels[(labels.Gender == gender) & (labels.Year == year)].set_index("node")["component"]
        for a, b in itertools.combinations(sorted(mine.index), 2):
            assert (find(a) == find(b)) == (mine[a] == mine[b])


def test_ratings_import_side_effect_free():
    assert ratings.METRICS[-1] == "NetRtg"
