"""Game-flow reports read from play-by-play lines in file order.

A play file is one game copy, and its lines are in game order. After the delivery rule the lines
are hash-partitioned by file, so every window here (partitioned by ``source_file``, ordered by
``line_no``) runs without another shuffle, and no window holds more than one game's lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtstats.functions.clock import elapsed_seconds, points_scored, seconds_left, strict_score_parts
from courtstats.functions.paths import with_path_fields
from courtstats.schemas import MADE, SHOT_ACTIONS
from courtstats.sources.lines import current_lines

COPY_COLUMNS = ["Gender", "Year", "Division", "File_Team", "Date"]


def _in_file_order():
    return Window.partitionBy("source_file").orderBy("line_no")


def _with_copy(df: DataFrame) -> DataFrame:
    return with_path_fields(df, folder_date_as="Date")


def _scored_lines(play_lines: DataFrame) -> DataFrame:
    lines = current_lines(play_lines)
    away, home = strict_score_parts(F.col("Score"))
    return lines.select("source_file", "line_no", away.alias("a"), home.alias("h"))


def lead_changes(play_lines: DataFrame) -> DataFrame:
    """Lead changes and the largest lead of each side in each game copy, from the running score.

    A lead change is a line whose leader (home or away) differs from the last earlier leader; lines
    with a tied or unreadable score have no leader.
    """
    lines = _scored_lines(play_lines)
    leader = F.when(F.col("h") > F.col("a"), 1).when(F.col("a") > F.col("h"), -1)
    before = _in_file_order().rowsBetween(Window.unboundedPreceding, -1)
    led = lines.select(
        "source_file", "a", "h", leader.alias("_leader"),
        F.last(leader, ignorenulls=True).over(before).alias("_prev"),
    )
    out = led.groupBy("source_file").agg(
        F.count_if(F.col("_leader").isNotNull() & (F.col("_leader") != F.col("_prev"))).cast("int").alias("lead_changes"),
        F.coalesce(F.max(F.greatest(F.col("h") - F.col("a"), F.lit(0))), F.lit(0)).alias("largest_home_lead"),
        F.coalesce(F.max(F.greatest(F.col("a") - F.col("h"), F.lit(0))), F.lit(0)).alias("largest_away_lead"),
    )
    return _with_copy(out).select(*COPY_COLUMNS, "lead_changes", "largest_home_lead", "largest_away_lead")


def comeback_wins(play_lines: DataFrame, min_deficit: int = 10) -> DataFrame:
    """Game copies won after trailing by at least ``min_deficit``, with the winner's largest deficit."""
    lines = _scored_lines(play_lines).where(F.col("a").isNotNull() & F.col("h").isNotNull())
    per_game = lines.groupBy("source_file").agg(
        F.max_by(F.struct("a", "h"), "line_no").alias("_final"),
        F.max(F.col("a") - F.col("h")).alias("_away_lead"),
        F.max(F.col("h") - F.col("a")).alias("_home_lead"),
    )
    fa, fh = F.col("_final.a"), F.col("_final.h")
    winner = F.when(fh > fa, "home").when(fa > fh, "away")
    deficit = F.when(winner == "home", F.greatest(F.col("_away_lead"), F.lit(0))).otherwise(
        F.greatest(F.col("_home_lead"), F.lit(0)))
    out = per_game.select("source_file", winner.alias("winner"), F.abs(fh - fa).alias("final_margin"),
                          deficit.alias("largest_deficit"))
    out = out.where(F.col("winner").isNotNull() & (F.col("largest_deficit") >= min_deficit))
    return _with_copy(out).select(*COPY_COLUMNS, "winner", "final_margin", "largest_deficit")


def scoring_runs(play_lines: DataFrame) -> DataFrame:
    """Longest unanswered scoring run of each team in each game copy, repeated lines included."""
    lines = current_lines(play_lines)
    scoring = lines.select("source_file", "line_no", "Team",
                           points_scored(F.col("Action"), F.col("Status")).alias("pts")).where(F.col("pts") > 0)
    changed = F.coalesce(F.lag("Team").over(_in_file_order()) != F.col("Team"), F.lit(True))
    runs = scoring.withColumn("_new", changed.cast("int")).withColumn(
        "_run", F.sum("_new").over(_in_file_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    per_run = runs.groupBy("source_file", "Team", "_run").agg(F.sum("pts").alias("_pts"))
    out = per_run.groupBy("source_file", "Team").agg(F.max("_pts").cast("long").alias("longest_run"))
    return _with_copy(out).select(*COPY_COLUMNS, "Team", "longest_run")


def scoring_droughts(play_lines: DataFrame) -> DataFrame:
    """Longest stretch of game time each team went without scoring in each game copy.

    Counted between consecutive made shots of the team, from tip-off (0) before its first.
    """
    lines = current_lines(play_lines)
    timed = lines.select(
        "source_file", "line_no", "Team",
        elapsed_seconds(F.col("Period"), F.col("TimeLeft")).alias("t"),
        ((F.col("Status") == MADE) & F.col("Action").isin(*SHOT_ACTIONS)).alias("_scores"),
    ).where(F.col("t").isNotNull() & F.col("_scores"))
    w = Window.partitionBy("source_file", "Team").orderBy("line_no")
    gaps = timed.select("source_file", "Team", (F.col("t") - F.lag("t", 1, 0).over(w)).alias("_gap"))
    out = gaps.groupBy("source_file", "Team").agg(F.max("_gap").cast("int").alias("longest_drought"))
    return _with_copy(out).select(*COPY_COLUMNS, "Team", "longest_drought")


CHECKPOINTS = [2100, 1800, 1500, 1200, 900, 600, 300, 0]


def margin_checkpoints(play_lines: DataFrame) -> DataFrame:
    """Home margin at every five minutes of regulation in each game copy, as of the last play before.

    Each line falls in the bucket of the latest checkpoint it precedes, the last line of each
    bucket is kept, and a running maximum over the eight buckets gives each checkpoint's answer, so
    no line is copied once per checkpoint.
    """
    lines = current_lines(play_lines)
    away, home = strict_score_parts(F.col("Score"))
    secs = seconds_left(F.col("Period"), F.col("TimeLeft"))
    kept = lines.select("source_file", "line_no", secs.alias("s"), (home - away).alias("m"),
                        F.col("Period")).where(
        F.col("s").isNotNull() & F.col("m").isNotNull() & (F.col("s") >= 0) & ~F.col("Period").endswith("OT"))
    bucket = F.least(F.floor(F.col("s") / 300) * 300, F.lit(max(CHECKPOINTS))).cast("int")
    last_in_bucket = kept.groupBy("source_file", bucket.alias("checkpoint")).agg(
        F.max_by(F.struct("line_no", "m"), "line_no").alias("_last"))
    files = lines.select("source_file").distinct()
    grid = files.select("source_file", F.explode(F.array(*[F.lit(c) for c in CHECKPOINTS])).alias("checkpoint"))
    filled = grid.join(last_in_bucket, ["source_file", "checkpoint"], "left")
    upto = Window.partitionBy("source_file").orderBy(F.col("checkpoint").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    answered = filled.select("source_file", "checkpoint", F.max("_last").over(upto).alias("_best"))
    out = answered.select("source_file", "checkpoint", F.col("_best.m").alias("home_margin"))
    return _with_copy(out).select(*COPY_COLUMNS, "checkpoint", "home_margin")


STINT_COLUMNS = COPY_COLUMNS + ["Team", "Player", "stint_no", "start_seconds", "end_seconds", "minutes",
                                "plus_minus"]


def player_stints(play_lines: DataFrame) -> DataFrame:
    """Each player's stints on court per game copy, from substitution lines.

    Players in a team's first known lineup start at tip-off; an 'Enters Game' line opens a stint and the
    player's next substitution line closes it (the last line of the file closes any left open).
    Minutes come from the game clock; plus-minus is the team's points minus its opponents' points
    scored between the stint's first and last line. White space around names doesn't count.
    """
    lines = current_lines(play_lines)
    first_team = F.min("Team").over(Window.partitionBy("source_file"))
    names = F.filter(F.transform(F.split("Lineup", r"\|"), lambda s: F.trim(s)), lambda s: s != "")
    timed = lines.select(
        "source_file", "line_no", "Team", F.trim("Player").alias("Player"), "Action",
        F.when(F.size(names) > 0, F.array_distinct(names)).alias("_names"),
        elapsed_seconds(F.col("Period"), F.col("TimeLeft")).alias("t"),
        points_scored(F.col("Action"), F.col("Status")).alias("pts"), first_team.alias("_first_team"),
    )
    # The clock and both running scores at a line, at the file's last line, and at tip-off.
    running = _in_file_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = _in_file_order().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    of_first = F.when(F.col("Team") == F.col("_first_team"), F.col("pts")).otherwise(0)
    timed = timed.withColumn("_at", F.struct("t", F.sum("pts").over(running).alias("all"),
                                             F.sum(of_first).over(running).alias("first")))
    timed = timed.withColumn("_last", F.last("_at").over(whole))
    tip_off = F.struct(F.lit(0).alias("t"), F.lit(0).cast("long").alias("all"), F.lit(0).cast("long").alias("first"))

    # Substitutions, and the players of each team's first known lineup as if they had entered at line 0.
    of_team = Window.partitionBy("source_file", "Team").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    starts = F.col("_names").isNotNull() & (F.count("_names").over(of_team) == 1)
    is_sub = F.col("Action").isin("Enters Game", "Leaves Game") & F.col("Player").isNotNull()
    change = lambda player, line, action, at: F.struct(
        player.alias("Player"), line.alias("line_no"), action.alias("Action"), at.alias("_at"))
    starters = F.transform("_names", lambda name: change(name, F.lit(0), F.lit("Enters Game"), tip_off))
    sub = F.array(change(F.col("Player"), F.col("line_no"), F.col("Action"), F.col("_at")))
    changes = timed.withColumn("_starts", starts).where(F.col("_starts") | is_sub).select(
        "source_file", "Team", "_first_team", "_last", F.explode(F.when(~F.col("_starts"), sub).when(
            is_sub, F.concat(starters, sub)).otherwise(starters)).alias("_change")).select(
        "source_file", "Team", "_first_team", "_last", "_change.*")

    per_player = Window.partitionBy("source_file", "Team", "Player").orderBy("line_no", F.col("Action").desc())
    stints = changes.withColumn("_end", F.coalesce(F.lead("_at").over(per_player), "_last")).where(
        F.col("Action") == "Enters Game")
    scored, by_first = (F.col(f"_end.{c}") - F.col(f"_at.{c}") for c in ("all", "first"))
    margin = F.when(F.col("Team") == F.col("_first_team"), 2 * by_first - scored).otherwise(scored - 2 * by_first)
    numbered = Window.partitionBy("source_file", "Team", "Player").orderBy("line_no")
    out = stints.select(
        "source_file", "Team", "Player",
        F.row_number().over(numbered).cast("int").alias("stint_no"),
        F.col("_at.t").cast("int").alias("start_seconds"),
        F.col("_end.t").cast("int").alias("end_seconds"),
        ((F.col("_end.t") - F.col("_at.t")) / 60.0).alias("minutes"),
        margin.cast("long").alias("plus_minus"),
    )
    return _with_copy(out).select(*STINT_COLUMNS)
