"""Ready-to-run jobs over a folder of line tables.

Each function takes a session and the folder holding ``box_lines``, ``play_lines`` and
``score_lines`` (Parquet) and returns the job's DataFrame. Cleaned tables that several reports
share (``team_games``, ``plays``, ``home_away``, ``team_season_stats``, ``period_scores``) are built
by the same functions the reports call, so every report runs over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtstats.operators import (
    assists,
    features,
    forecast,
    gameflow,
    games,
    impact,
    master,
    players,
    possessions,
    quality,
    ratings,
    schedule,
    shots,
    strength,
)
from courtstats.operators.model import win_probability_model
from courtstats.plans import publish, refresh, upsert
from courtstats.session import scratch_path, written
from courtstats.sources.lines import read_line_table
from courtstats.sources.sinks import append_parquet, write_report_csv


def _box(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, "box_lines")


def _play(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, "play_lines")


def _score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, "score_lines")


# Cleaned tables -------------------------------------------------------------------------------

def _team_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.team_games(_box(spark, tables_dir))


def _plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.plays(_play(spark, tables_dir))


def _home_away(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.home_away(_score(spark, tables_dir))


def _appended(df: DataFrame, name: str) -> DataFrame:
    """Append ``df`` to a new gzip Parquet table and return what was written."""
    path = scratch_path(df.sparkSession, name)
    append_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _reported(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """Write ``df`` as one gzip CSV file with a header and return its rows, computed once, both in ``order``."""
    rows = written(df, name)  # reading a table back keeps no order
    rows = rows.orderBy(*order) if order else rows
    write_report_csv(rows, scratch_path(df.sparkSession, f"{name}-csv"))
    return rows


def run_team_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append each game copy's two team totals to the team_games table."""
    return _appended(_team_games(spark, tables_dir), "team_games")


def run_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the cleaned plays to the plays table."""
    return _appended(_plays(spark, tables_dir), "plays")


def run_home_away(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append each game copy's home and away team to the home_away table."""
    return _appended(_home_away(spark, tables_dir), "home_away")


def run_period_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.period_scores(_score(spark, tables_dir))


def run_team_season_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.team_season_stats(_team_games(spark, tables_dir))


def run_league_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.league_summary(run_team_season_stats(spark, tables_dir))


def run_win_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows of the 2017 season, as the ingest pipeline writes them."""
    return features.win_features(_plays(spark, tables_dir), _team_games(spark, tables_dir),
                                 run_team_season_stats(spark, tables_dir), _home_away(spark, tables_dir))


# Shots and assists ----------------------------------------------------------------------------

def run_pps_by_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reported(shots.pps_by_action(_plays(spark, tables_dir)), "pps_by_action")


def run_pps_by_shot_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reported(shots.pps_by_shot_clock(_plays(spark, tables_dir)), "pps_by_shot_clock", F.col("Shot_Clock"))


def run_clutch_pps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shots.clutch_pps(_plays(spark, tables_dir))


def run_team_shot_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shots.team_shot_mix(_plays(spark, tables_dir))


def run_player_shooting_by_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shots.player_shooting_by_action(_plays(spark, tables_dir))


def run_team_shot_clock_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shots.team_shot_clock_profile(_plays(spark, tables_dir))


def run_assists_by_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reported(assists.assists_by_action(_plays(spark, tables_dir)), "assists_by_action")


def run_assists_by_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reported(assists.assists_by_player(_plays(spark, tables_dir)), "assists_by_player",
                     F.col("TotalAssists").desc())


def run_top_assist_pairs_per_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assists.top_assist_pairs_per_team(_plays(spark, tables_dir))


def run_team_assist_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assists.team_assist_share(_plays(spark, tables_dir))


def run_assist_network_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assists.assist_network_rank(_plays(spark, tables_dir))


# Ratings and schedule -------------------------------------------------------------------------

def run_net_rating_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.net_rating_leaders(run_team_season_stats(spark, tables_dir))


def run_net_rating_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.net_rating_percentiles(run_team_season_stats(spark, tables_dir))


def run_season_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.season_standings(run_team_season_stats(spark, tables_dir))


def run_similar_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strength.similar_teams(run_team_season_stats(spark, tables_dir))


def run_elo_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strength.elo_ratings(_team_games(spark, tables_dir))


def run_adjusted_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strength.adjusted_ratings(_team_games(spark, tables_dir))


def run_team_game_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedule.team_game_log(_team_games(spark, tables_dir))


def run_rolling_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedule.rolling_form(run_team_game_log(spark, tables_dir))


def run_win_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedule.win_streaks(run_team_game_log(spark, tables_dir))


def run_rest_days_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedule.rest_days_effect(run_team_game_log(spark, tables_dir))


def run_head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedule.head_to_head(_team_games(spark, tables_dir))


def run_home_court_advantage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedule.home_court_advantage(_team_games(spark, tables_dir), _home_away(spark, tables_dir))


def run_game_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedule.game_pace(_team_games(spark, tables_dir))


def run_pace_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedule.pace_quantiles_approx(run_game_pace(spark, tables_dir))


# Players --------------------------------------------------------------------------------------

def run_player_season_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.player_season_totals(_box(spark, tables_dir))


def run_player_scoring_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.player_scoring_leaders(run_player_season_totals(spark, tables_dir))


def run_single_game_highs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.single_game_highs(_box(spark, tables_dir))


def run_lineup_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.lineup_usage(_play(spark, tables_dir))


def run_distinct_players_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.distinct_players_approx(_plays(spark, tables_dir))


def run_margin_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.margin_quantiles_approx(_plays(spark, tables_dir))


def run_player_stints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gameflow.player_stints(_play(spark, tables_dir))


# Game flow ------------------------------------------------------------------------------------

def run_lead_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gameflow.lead_changes(_play(spark, tables_dir))


def run_comeback_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gameflow.comeback_wins(_play(spark, tables_dir))


def run_scoring_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gameflow.scoring_runs(_play(spark, tables_dir))


def run_scoring_droughts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gameflow.scoring_droughts(_play(spark, tables_dir))


def run_margin_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gameflow.margin_checkpoints(_play(spark, tables_dir))


# Line scores and data quality -----------------------------------------------------------------

def run_overtime_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.overtime_games(run_period_scores(spark, tables_dir))


def run_team_period_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.team_period_scoring(run_period_scores(spark, tables_dir))


def run_line_score_vs_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.line_score_vs_box(run_period_scores(spark, tables_dir), _box(spark, tables_dir))


def run_box_play_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.box_play_reconcile(_box(spark, tables_dir), _play(spark, tables_dir))


def run_box_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean box lines to a clean table and failing ones, with reasons, to a quarantine table; return those."""
    clean, failing = quality.box_quarantine(_box(spark, tables_dir))
    append_parquet(clean, scratch_path(spark, "box-clean"))
    return _appended(failing, "box-quarantine")


def run_play_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean play lines to a clean table and failing ones, with reasons, to a quarantine table; return those."""
    clean, failing = quality.play_quarantine(_play(spark, tables_dir))
    append_parquet(clean, scratch_path(spark, "play-clean"))
    return _appended(failing, "play-quarantine")


def run_game_copy_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.game_copy_agreement(_home_away(spark, tables_dir), _plays(spark, tables_dir))


def run_game_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.game_inventory(_box(spark, tables_dir), _play(spark, tables_dir), _score(spark, tables_dir))


def run_redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.redelivered_files(_box(spark, tables_dir), _play(spark, tables_dir), _score(spark, tables_dir))


# Model ----------------------------------------------------------------------------------------

def run_win_probability_model(spark: SparkSession, tables_dir: str, test_year: str = "2019",
                              output: str | None = None) -> DataFrame:
    """Fit on every other season's game states and score ``test_year``; save the model and the scored rows.

    They go to ``model`` and ``scored`` under ``output``, a fresh shared folder by default.
    """
    output = output or scratch_path(spark, "win-probability")
    rows = features.win_features(_plays(spark, tables_dir), _team_games(spark, tables_dir),
                                 run_team_season_stats(spark, tables_dir), _home_away(spark, tables_dir),
                                 year=None, ordered=False)
    scored = win_probability_model(written(rows, "win-features"), test_year, model_path=f"{output}/model")
    append_parquet(scored, f"{output}/scored", mode="overwrite")
    return spark.read.schema(scored.schema).parquet(f"{output}/scored")


# Merges, compaction and the full refresh -------------------------------------------------------

def run_team_games_upsert(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    """Merge box score files into a new team_games table over ``runs`` rising cutoffs, then rerun the last."""
    lines = _box(spark, tables_dir)
    table = scratch_path(spark, "team_games_table")
    cutoffs = upsert.arrival_cutoffs(lines, runs)
    for cutoff in cutoffs + cutoffs[-1:]:
        result = upsert.team_games_upsert(spark, lines, table, cutoff)
    return result


def run_plays_upsert(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    """Merge play files into a new plays table over ``runs`` rising cutoffs, then rerun the last."""
    lines = _play(spark, tables_dir)
    table = scratch_path(spark, "plays_table")
    cutoffs = upsert.arrival_cutoffs(lines, runs)
    for cutoff in cutoffs + cutoffs[-1:]:
        result = upsert.plays_upsert(spark, lines, table, cutoff)
    return result


def run_play_files_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the play files into a table partitioned by Gender and Year, and read it back."""
    path = scratch_path(spark, "plays_compact")
    refresh.compact_play_files(_play(spark, tables_dir), path)
    return refresh.read_compacted_plays(spark, path)


def run_season_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild every cleaned table and report; one row per output with its row count."""
    return refresh.season_refresh(spark, tables_dir, scratch_path(spark, "season"))


def run_publish_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the team, shot and assist reports as single CSV files; one row per report with its row count."""
    return publish.publish_reports(written(_team_games(spark, tables_dir), "team_games"),
                                   written(_plays(spark, tables_dir), "plays"), scratch_path(spark, "published"))


# Games as a whole -----------------------------------------------------------------------------

def run_game_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One agreed record per game; copies that aren't of exactly two teams go to a quarantine table."""
    games_table, set_aside = master.game_master(
        _box(spark, tables_dir), _play(spark, tables_dir), _score(spark, tables_dir))
    append_parquet(set_aside, scratch_path(spark, "game-copies-quarantine"))
    return games_table


def run_possessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return possessions.possessions(_play(spark, tables_dir))


def run_player_impact(spark: SparkSession, tables_dir: str, penalty: float = 1000.0) -> DataFrame:
    return impact.player_impact(_play(spark, tables_dir), run_possessions(spark, tables_dir),
                                run_game_master(spark, tables_dir), penalty)


def run_pregame_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each game's chance of a win of its first team, as known before its day."""
    return forecast.pregame_forecast(run_game_master(spark, tables_dir))
