"""Shared pieces of the DuckDB statements that state what the jobs return.

The statements run over the line tables registered as views under their own names. They are
written for plain SQL engines, independently of the Spark code, and serve as its tests.
"""

from __future__ import annotations

# Regulation minutes left after each period (any other period, overtime included, gives 0).
PERIOD_MINUTES_SQL = (
    "CASE {p} WHEN '1st Period' THEN 30 WHEN '2nd Period' THEN 20 WHEN '1st Half' THEN 20 "
    "WHEN '3rd Period' THEN 10 ELSE 0 END"
)

# Points a made shot of an action is worth.
SHOT_VALUE_SQL = (
    "CASE {a} WHEN 'Three Point Jumper' THEN 3 WHEN 'Two Point Jumper' THEN 2 WHEN 'Layup' THEN 2 "
    "WHEN 'Dunk' THEN 2 WHEN 'Tip In' THEN 2 WHEN 'Free Throw' THEN 1 ELSE 0 END"
)


def sql_int(expr: str) -> str:
    """An integer when ``expr`` is an integer text, else NULL."""
    return f"(CASE WHEN regexp_full_match({expr}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST({expr} AS INTEGER) END)"


def current_cte(table: str, name: str) -> str:
    """CTE ``name``: the latest delivery of each file of ``table``, each line once, with path fields."""
    return f"""{name} AS (
    SELECT *,
        string_split(source_file, '/')[-6] AS Gender,
        string_split(source_file, '/')[-5] AS Year,
        string_split(source_file, '/')[-4] AS Division,
        url_decode(string_split(source_file, '/')[-3]) AS File_Team,
        replace(string_split(source_file, '/')[-2], '.', '/') AS Folder_Date
    FROM (
        SELECT * EXCLUDE (_rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY source_file, arrived_at, line_no) AS _rn
            FROM {table}
            QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY source_file)
        ) WHERE _rn = 1
    )
)"""


def plays_cte(name: str = "plays") -> str:
    """CTEs ``cur_plays`` and ``name``: the cleaned plays table."""
    m = sql_int("string_split(TimeLeft, ':')[1]")
    s = sql_int("string_split(TimeLeft, ':')[2]")
    a = sql_int("string_split(Score, '-')[1]")
    h = sql_int("string_split(Score, '-')[2]")
    return f"""{current_cte('play_lines', 'cur_plays')},
{name} AS (
    SELECT DISTINCT Gender, Year, Division, Date, Time, Score, Team, Player, Status, Action, Shot_Clock,
        CAST(60 * {m} + {s} + 60 * ({PERIOD_MINUTES_SQL.format(p='Period')}) AS INTEGER) AS Seconds_Left,
        {a} AS Away_Score, {h} AS Home_Score, CAST({h} - {a} AS INTEGER) AS Home_Margin, File_Team
    FROM cur_plays
    WHERE Action IS NOT NULL AND Action NOT IN ('Enters Game', 'Leaves Game')
)"""


STAT_NAMES = ["FGM", "FGA", "3FG", "3FGA", "FT", "FTA", "PTS", "ORebs", "DRebs", "Tot_Reb", "AST", "TO",
              "STL", "BLK", "Fouls"]
RAW_NAMES = ["FGM", "FGA", "FG3", "FG3A", "FT", "FTA", "PTS", "ORebs", "DRebs", "Tot_Reb", "AST", "TO",
             "STL", "BLK", "Fouls"]


def team_games_cte(name: str = "team_games") -> str:
    """CTEs ``cur_box``, ``totals`` and ``name``: the team_games table."""
    counts = ", ".join(f'coalesce("{r}", 0) AS "{s}"' for r, s in zip(RAW_NAMES, STAT_NAMES))
    left = ", ".join(f'l."{s}"' for s in STAT_NAMES)
    right = ", ".join(f'r."{s}" AS "opp_{s}"' for s in STAT_NAMES)
    return f"""{current_cte('box_lines', 'cur_box')},
totals AS (
    SELECT Gender, Year, Division, Date, Time, File_Team, Team, {counts}
    FROM cur_box WHERE Player = 'Totals'
),
{name} AS (
    SELECT l.Gender, l.Year, l.Division, l.Date, l.Time, l.File_Team, l.Team, {left},
        r.Team AS opp_Team, {right}
    FROM totals l JOIN totals r
      ON l.File_Team = r.File_Team AND l.Time = r.Time AND l.Date = r.Date AND l.Team <> r.Team
    WHERE l.PTS <> 0 AND r.PTS <> 0
)"""


def season_stats_cte(name: str = "season_stats") -> str:
    """CTEs of :func:`team_games_cte` plus ``name``: team_season_stats."""
    stats = STAT_NAMES + [f"opp_{s}" for s in STAT_NAMES]
    sums = ", ".join(f'CAST(sum("{c}") AS BIGINT) AS "{c}"' for c in stats)

    def d(x: str) -> str:
        return f"CAST({x} AS DOUBLE)"

    poss = f'({d("FGA")} + {d("\"TO\"")} + 0.475::DOUBLE * {d("FTA")} - {d("ORebs")})'
    opp_poss = f'({d("opp_FGA")} + {d("opp_TO")} + 0.475::DOUBLE * {d("opp_FTA")} - {d("opp_ORebs")})'

    def div(a: str, b: str) -> str:
        return f"({a} / NULLIF({b}, 0))"

    ppp = div(d("PTS"), poss)
    opp_ppp = div(d("opp_PTS"), opp_poss)
    metrics = {
        "FT%": div(d("FT"), d("FTA")),
        "OREB%": div(d("ORebs"), d("ORebs + opp_DRebs")),
        # Round half away from zero at two places, computed exactly on integers.
        "DREB%": f"(CASE WHEN (DRebs + opp_ORebs) = 0 THEN NULL ELSE "
                 f"floor((200 * DRebs + (DRebs + opp_ORebs)) / (2 * (DRebs + opp_ORebs))) / 100.0 END)",
        "POSS": poss,
        "opp_POSS": opp_poss,
        "AST%": div(d("AST"), d("FGM")),
        "PPP": ppp,
        "opp_PPP": opp_ppp,
        "eFG%": div(f'({d("FGM")} + 0.5::DOUBLE * {d("\"3FG\"")})', d("FGA")),
        "opp_eFG%": div(f'({d("opp_FGM")} + 0.5::DOUBLE * {d("opp_3FG")})', d("opp_FGA")),
        "TOV%": div(d('"TO"'), poss),
        "FTr": div(d("FTA"), d("FGA")),
        "3PAr": div(d('"3FGA"'), d("FGA")),
        "STL%": div(d("STL"), opp_poss),
        "BLK%": div(d("BLK"), d("opp_FGA")),
        "Pace": div(poss, d("GP")),
        "opp_Pace": div(opp_poss, d("GP")),
        "ORtg": f"({ppp} * 100)",
        "DRtg": f"({opp_ppp} * 100)",
        "NetRtg": f"({ppp} * 100 - {opp_ppp} * 100)",
    }
    metric_sql = ", ".join(f'{expr} AS "{name}"' for name, expr in metrics.items())
    return f"""{team_games_cte()},
sums AS (
    SELECT Gender, Year, Division, Team, {sums},
        CAST(count(*) AS BIGINT) AS GP,
        CAST(sum(CASE WHEN PTS > opp_PTS THEN 1 ELSE 0 END) AS BIGINT) AS Win,
        CAST(sum(CASE WHEN PTS < opp_PTS THEN 1 ELSE 0 END) AS BIGINT) AS Loss
    FROM team_games GROUP BY Gender, Year, Division, Team
),
{name} AS (SELECT *, {metric_sql} FROM sums)"""


def home_away_cte(name: str = "home_away") -> str:
    """CTEs ``cur_scores``, ``score_teams`` and ``name``: the home_away table."""
    return f"""{current_cte('score_lines', 'cur_scores')},
score_teams AS (
    SELECT Gender, Year, Division, File_Team, Folder_Date AS Date, line_no,
        CASE WHEN regexp_replace(text, '\\r$', '') LIKE '"%'
             THEN replace(regexp_extract(regexp_replace(text, '\\r$', ''), '^"((?:[^"]|"")*)"', 1), '""', '"')
             ELSE regexp_extract(regexp_replace(text, '\\r$', ''), '^([^,]*)', 1) END AS Team
    FROM cur_scores
    WHERE line_no > 1 AND regexp_replace(text, '\\r$', '') <> ''
),
{name} AS (
    SELECT DISTINCT a.Gender, a.Division, a.Year, a.Date, a.File_Team, h.Team AS Home_Team, a.Team AS Away_Team
    FROM score_teams a JOIN score_teams h
      ON a.Gender = h.Gender AND a.Year = h.Year AND a.Division = h.Division AND a.File_Team = h.File_Team
     AND a.Date = h.Date AND a.line_no < h.line_no AND a.Team <> h.Team
)"""
