"""Plan shape: no Python row-at-a-time UDFs, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from courtstats.plans import jobs

NATIVE_JOBS = [
    "team_games", "plays", "home_away", "team_season_stats", "league_summary", "win_features", "pps_by_action",
    "pps_by_shot_clock", "assists_by_action", "assists_by_player", "lead_changes", "margin_checkpoints",
    "player_season_totals", "box_play_reconcile", "team_game_log", "game_inventory",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NATIVE_JOBS)
def test_plan_is_native(spark, data_root, name):
    plan = _plan(getattr(jobs, f"run_{name}")(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.run_team_games(spark, f"{data_root}/sf0.001"))
    assert "Lineup" not in plan
    scan = [line for line in plan.splitlines() if "FileScan" in line or "Scan parquet" in line]
    assert scan and all("MP" not in line.split("ReadSchema")[-1] for line in scan)
