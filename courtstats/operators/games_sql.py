"""DuckDB statements of what the ingest jobs return, over the line tables as views."""

from courtstats.functions.sqlparts import current_cte, home_away_cte, plays_cte, sql_int, team_games_cte

TEAM_GAMES_SQL = f"WITH {team_games_cte()} SELECT * FROM team_games"

PLAYS_SQL = f"WITH {plays_cte()} SELECT * FROM plays"

HOME_AWAY_SQL = f"WITH {home_away_cte()} SELECT * FROM home_away"

PERIOD_SCORES_SQL = f"""WITH {current_cte('score_lines', 'cur_scores')},
lines AS (
    SELECT Gender, Year, Division, File_Team, Folder_Date AS Date, source_file, line_no,
        regexp_replace(text, '\\r$', '') AS line
    FROM cur_scores WHERE regexp_replace(text, '\\r$', '') <> ''
),
cells AS (
    SELECT *, string_split(regexp_replace(line, '^("([^"]|"")*"|[^,]*)(,|$)', ''), ',') AS rest
    FROM lines
),
header AS (
    SELECT source_file, unnest(rest[1:len(rest) - 1]) AS Period,
        generate_subscripts(rest[1:len(rest) - 1], 1) AS idx
    FROM cells WHERE line_no = 1
),
body AS (
    SELECT *,
        CASE WHEN line LIKE '"%' THEN replace(regexp_extract(line, '^"((?:[^"]|"")*)"', 1), '""', '"')
             ELSE regexp_extract(line, '^([^,]*)', 1) END AS Team,
        CASE WHEN line_no = min(line_no) OVER (PARTITION BY source_file) THEN 'away'
             WHEN line_no = max(line_no) OVER (PARTITION BY source_file) THEN 'home'
             ELSE 'middle' END AS Side
    FROM cells WHERE line_no > 1
)
SELECT b.Gender, b.Year, b.Division, b.File_Team, b.Date, b.Team, b.Side, h.Period,
    {sql_int('b.rest[h.idx]')} AS Points
FROM body b JOIN header h ON b.source_file = h.source_file"""
