"""Ingest jobs: team totals beside their opponents', cleaned plays, home and away teams, period scores.

Every function takes line tables (see :mod:`courtstats.sources.lines`) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtstats.functions.clock import score_parts, seconds_left
from courtstats.functions.paths import with_path_fields
from courtstats.schemas import RAW_STATS, RAW_TO_STAT, STATS, SUBSTITUTIONS, TOTALS
from courtstats.sources.lines import current_lines

TEAM_GAMES_COLUMNS = (
    ["Gender", "Year", "Division", "Date", "Time", "File_Team", "Team"]
    + STATS
    + ["opp_Team"]
    + [f"opp_{s}" for s in STATS]
)

PLAYS_COLUMNS = [
    "Gender", "Year", "Division", "Date", "Time", "Score", "Team", "Player", "Status", "Action",
    "Shot_Clock", "Seconds_Left", "Away_Score", "Home_Score", "Home_Margin", "File_Team",
]

SCHOOL = ["Gender", "Division", "File_Team"]

HOME_AWAY_COLUMNS = ["Gender", "Division", "Year", "Date", "File_Team", "Home_Team", "Away_Team"]


def team_totals(box_lines: DataFrame, current: bool = True) -> DataFrame:
    """Each file's ``Totals`` lines with path fields and NULL counts as 0 (counts renamed to STATS)."""
    lines = current_lines(box_lines) if current else box_lines
    totals = lines.where(F.col("Player") == TOTALS)
    totals = with_path_fields(totals)
    return totals.select(
        "Gender", "Year", "Division", "Date", "Time", "File_Team", "Team",
        *[F.coalesce(F.col(raw), F.lit(0)).alias(RAW_TO_STAT[raw]) for raw in RAW_STATS],
        *([F.col("source_file"), F.col("arrived_at")]),
    )


def pair_opponents(totals: DataFrame, pair_keys: list[str] | None = None) -> DataFrame:
    """Put each team line beside every other team's line of the same game, both directions.

    Lines pair on equal File_Team, Time and Date (plus ``pair_keys``) and a different Team. Lines
    with 0 points never appear in a kept pair, so they are dropped before the join. A pairing key is
    one game's lines, so the sort-merge join cannot meet a hot key that grows with the data.
    """
    keys = ["File_Team", "Time", "Date"] + list(pair_keys or [])
    scored = totals.where(F.col("PTS") != 0)
    left = scored.alias("l")
    right = scored.select(*keys, F.col("Team").alias("opp_Team"),
                          *[F.col(s).alias(f"opp_{s}") for s in STATS]).alias("r")
    cond = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in keys] + [F.col("l.Team") != F.col("r.opp_Team")]
    joined = left.join(right, cond, "inner")
    return joined.select(
        *[F.col(f"l.{c}").alias(c) for c in ["Gender", "Year", "Division", "Date", "Time", "File_Team", "Team"]],
        *[F.col(f"l.{s}") for s in STATS],
        F.col("r.opp_Team"),
        *[F.col(f"r.opp_{s}") for s in STATS],
        *[F.col(f"l.{k}") for k in (pair_keys or []) if k not in TEAM_GAMES_COLUMNS],
    )


def team_games(box_lines: DataFrame, pair_keys: list[str] | None = None) -> DataFrame:
    """Each team's game totals beside its opponent's: one row per game copy and side.

    Uses each file's latest delivery. Opponents pair on File_Team, Time and Date only, so a
    school's men's and women's games at the same date and time also pair; pass
    ``pair_keys=['Gender']`` to keep them apart. Games where either side has 0 points are dropped.
    """
    return pair_opponents(team_totals(box_lines), pair_keys).select(*TEAM_GAMES_COLUMNS)


def _is_play() -> Column:
    return F.col("Action").isNotNull() & ~F.col("Action").isin(*SUBSTITUTIONS)


def derive_plays(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Play lines without substitutions, with game clock, scores and home margin derived.

    No delivery rule and no de-duplication: callers decide which lines count. ``keep`` names extra
    input columns to carry along (such as the delivery of a streamed line).
    """
    kept = with_path_fields(lines.where(_is_play()))
    away, home = score_parts(F.col("Score"))
    return kept.select(
        "Gender", "Year", "Division", "Date", "Time", "Score", "Team", "Player", "Status", "Action",
        "Shot_Clock",
        seconds_left(F.col("Period"), F.col("TimeLeft")).alias("Seconds_Left"),
        away.alias("Away_Score"),
        home.alias("Home_Score"),
        (home - away).alias("Home_Margin"),
        "File_Team",
        *(keep or []),
    )


def merge_repeats(plays: DataFrame) -> DataFrame:
    """``plays`` with identical ones merged.

    They are shuffled by school: plays of a game stay together, which packs them far smaller than spread rows.
    """
    return plays.repartition(*SCHOOL).distinct()


def plays(play_lines: DataFrame) -> DataFrame:
    """Cleaned play-by-play: no substitutions, game clock and scores derived, repeats merged.

    Uses each file's latest delivery. ``Seconds_Left`` counts down over regulation (overtime
    restarts near 0). Scores come from the ``away-home`` Score text; unreadable parts give NULL.
    Identical plays of one game copy, such as two missed free throws at one clock reading, merge
    into one row.

    Lines are shuffled once, by school. That serves the delivery rule, the merging of repeats and reports that
    match plays of one school's folder. Within a school, a hash stands for the long path of a file.
    """
    lines = with_path_fields(play_lines).select(
        *SCHOOL, "Year", "Date", "Time", "Score", "Team", "Player", "Status", "Action", "Shot_Clock",
        seconds_left(F.col("Period"), F.col("TimeLeft")).alias("Seconds_Left"),
        "arrived_at", F.xxhash64("source_file").alias("_file"),
    ).repartition(*SCHOOL)
    latest = F.max("arrived_at").over(Window.partitionBy(*SCHOOL, "_file"))
    current = lines.withColumn("_latest", latest).where((F.col("arrived_at") == F.col("_latest")) & _is_play())
    away, home = score_parts(F.col("Score"))
    scores = {"Away_Score": away, "Home_Score": home, "Home_Margin": home - away}
    return current.drop("arrived_at", "_file", "_latest").distinct().withColumns(scores).select(*PLAYS_COLUMNS)


def first_cell(line: Column) -> Column:
    """The first cell of a CSV line without its quoting; an empty cell is empty text."""
    parsed = F.from_csv(line, "Team STRING", {"mode": "PERMISSIVE", "escape": '"'}).getField("Team")
    return F.coalesce(parsed, F.lit(""))


def score_file_lines(score_lines: DataFrame) -> DataFrame:
    """Team lines of each current line-score file: path fields, folder date, line number and team.

    The header (line 1) and empty lines are skipped; a trailing carriage return is removed and the
    first CSV field, unquoted, is the team.
    """
    lines = current_lines(score_lines)
    text = F.regexp_replace("text", "\r$", "")
    body = lines.where((F.col("line_no") > 1) & (text != ""))
    body = with_path_fields(body, folder_date_as="Date")
    team = first_cell(text)
    return body.select("Gender", "Year", "Division", "File_Team", "Date", "source_file", "line_no",
                       text.alias("line"), team.alias("Team"))


def home_away(score_lines: DataFrame) -> DataFrame:
    """Home and away team of each game copy: the later team line of a line score is home.

    Every two team lines of one game copy with different teams give a row (a normal file has
    exactly two); a file with one team line gives none.
    """
    teams = score_file_lines(score_lines).select(*["Gender", "Year", "Division", "File_Team", "Date"],
                                                 "line_no", "Team")
    copy_key = ["Gender", "Year", "Division", "File_Team", "Date"]
    away = teams.alias("a")
    home = teams.alias("h")
    cond = [F.col(f"a.{k}") == F.col(f"h.{k}") for k in copy_key] + [
        F.col("a.line_no") < F.col("h.line_no"),
        F.col("a.Team") != F.col("h.Team"),
    ]
    pairs = away.join(home, cond, "inner").select(
        F.col("a.Gender").alias("Gender"),
        F.col("a.Division").alias("Division"),
        F.col("a.Year").alias("Year"),
        F.col("a.Date").alias("Date"),
        F.col("a.File_Team").alias("File_Team"),
        F.col("h.Team").alias("Home_Team"),
        F.col("a.Team").alias("Away_Team"),
    )
    return pairs.distinct()


CELL = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def csv_cells(line: Column) -> Column:
    """All cells of a CSV line without their quoting."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CELL), 1)
    return F.transform(cells, lambda c: F.when(c.startswith('"'), F.replace(
        c.substr(F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))).otherwise(c))


def period_scores(score_lines: DataFrame) -> DataFrame:
    """Points per team and period from line score files, overtime included.

    Header cells from the second to the one before last name the periods. Each team line gives one
    row per period; the first team line of a file is 'away', the last 'home' (a lone line is
    'away'). A cell that is not an integer gives NULL points.
    """
    lines = current_lines(score_lines)
    text = F.regexp_replace("text", "\r$", "")
    lines = with_path_fields(lines.where(text != ""), folder_date_as="Date").select(
        "Gender", "Year", "Division", "File_Team", "Date", "source_file", "line_no",
        text.alias("line"),
        F.slice(csv_cells(text), F.lit(2), F.length(text) + 1).alias("_rest"),  # all cells after the first
    )
    header = lines.where(F.col("line_no") == 1).select(
        "source_file",
        F.posexplode(F.slice("_rest", F.lit(1), F.greatest(F.size("_rest") - 1, F.lit(0)))).alias("_idx", "Period"),
    )
    side_w = Window.partitionBy("source_file")
    body = lines.where(F.col("line_no") > 1)
    body = body.withColumn("_first", F.min("line_no").over(side_w)).withColumn(
        "_last", F.max("line_no").over(side_w))
    body = body.select(
        "Gender", "Year", "Division", "File_Team", "Date", "source_file",
        first_cell(F.col("line")).alias("Team"),
        F.when(F.col("line_no") == F.col("_first"), F.lit("away"))
        .when(F.col("line_no") == F.col("_last"), F.lit("home"))
        .otherwise(F.lit("middle")).alias("Side"),
        "_rest",
    )
    joined = body.join(header, "source_file")
    return joined.select(
        "Gender", "Year", "Division", "File_Team", "Date", "Team", "Side", "Period",
        F.try_element_at("_rest", F.col("_idx") + 1).try_cast("int").alias("Points"),
    )
