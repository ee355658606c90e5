"""DuckDB statements of what the data-quality and line-score reports return."""

from courtstats.functions.sqlparts import SHOT_VALUE_SQL, current_cte, home_away_cte, plays_cte
from courtstats.operators.games_sql import PERIOD_SCORES_SQL


OVERTIME_GAMES_SQL = f"""WITH ps AS (SELECT * FROM ({PERIOD_SCORES_SQL}))
SELECT Gender, Year, Division, File_Team, Date, CAST(count(DISTINCT Period) AS INTEGER) AS ot_periods,
    CAST(sum(Points) FILTER (WHERE Side = 'away') AS BIGINT) AS away_ot_points,
    CAST(sum(Points) FILTER (WHERE Side = 'home') AS BIGINT) AS home_ot_points
FROM ps WHERE ends_with(Period, 'OT')
GROUP BY Gender, Year, Division, File_Team, Date"""

TEAM_PERIOD_SCORING_SQL = f"""WITH ps AS (SELECT * FROM ({PERIOD_SCORES_SQL}))
SELECT Gender, Year, Team, Period, count(*) AS games, avg(CAST(Points AS DOUBLE)) AS avg_points
FROM ps WHERE Team = File_Team AND Points IS NOT NULL
GROUP BY Gender, Year, Team, Period"""

LINE_SCORE_VS_BOX_SQL = f"""WITH ps AS (SELECT * FROM ({PERIOD_SCORES_SQL})),
{current_cte('box_lines', 'cur_box')},
line AS (
    SELECT Gender, Year, Division, File_Team, Date, Team, CAST(sum(Points) AS BIGINT) AS line_points
    FROM ps GROUP BY ALL
),
box AS (
    SELECT Gender, Year, Division, File_Team, Folder_Date AS Date, Team, max(PTS) AS box_PTS
    FROM cur_box WHERE Player = 'Totals' GROUP BY ALL
)
SELECT l.Gender, l.Year, l.Division, l.File_Team, l.Date, l.Team, line_points, box_PTS,
    coalesce(line_points = box_PTS, false) AS matches
FROM line l JOIN box b
  ON l.Gender = b.Gender AND l.Year = b.Year AND l.Division = b.Division AND l.File_Team = b.File_Team
 AND l.Date = b.Date AND l.Team = b.Team"""

BOX_PLAY_RECONCILE_SQL = f"""WITH {current_cte('box_lines', 'cur_box')}, {current_cte('play_lines', 'cur_plays')},
box AS (
    SELECT Gender, Year, Division, File_Team, Folder_Date AS Date, Team, PTS AS box_PTS, FGM AS box_FGM, FT AS box_FT
    FROM cur_box WHERE Player = 'Totals'
),
copies AS (SELECT DISTINCT Gender, Year, Division, File_Team, Folder_Date AS Date FROM cur_plays),
play AS (
    SELECT Gender, Year, Division, File_Team, Folder_Date AS Date, Team,
        CAST(sum(CASE WHEN Status = 'made' THEN {SHOT_VALUE_SQL.format(a='Action')} ELSE 0 END) AS BIGINT) AS play_PTS,
        count(*) FILTER (WHERE Status = 'made' AND Action IN
            ('Three Point Jumper', 'Two Point Jumper', 'Layup', 'Dunk', 'Tip In')) AS play_FGM,
        count(*) FILTER (WHERE Status = 'made' AND Action = 'Free Throw') AS play_FT
    FROM cur_plays GROUP BY ALL
)
SELECT b.Gender, b.Year, b.Division, b.File_Team, b.Date, b.Team, box_PTS, coalesce(play_PTS, 0) AS play_PTS,
    box_FGM, coalesce(play_FGM, 0) AS play_FGM, box_FT, coalesce(play_FT, 0) AS play_FT,
    coalesce(box_PTS = coalesce(play_PTS, 0) AND box_FGM = coalesce(play_FGM, 0) AND box_FT = coalesce(play_FT, 0),
             false) AS matches
FROM box b
SEMI JOIN copies c ON b.Gender = c.Gender AND b.Year = c.Year AND b.Division = c.Division
    AND b.File_Team = c.File_Team AND b.Date = c.Date
LEFT JOIN play p ON b.Gender = p.Gender AND b.Year = p.Year AND b.Division = p.Division
    AND b.File_Team = p.File_Team AND b.Date = p.Date AND b.Team = p.Team"""

BOX_QUARANTINE_SQL = f"""WITH {current_cte('box_lines', 'cur_box')},
checked AS (
    SELECT *, count(*) FILTER (WHERE Player = 'Totals') OVER (PARTITION BY source_file) AS n_totals FROM cur_box
)
SELECT source_file, line_no, arrived_at, reason FROM (
    SELECT source_file, line_no, arrived_at, 'null_count' AS reason FROM checked
    WHERE FGM IS NULL OR FGA IS NULL OR FG3 IS NULL OR FG3A IS NULL OR FT IS NULL OR FTA IS NULL OR PTS IS NULL
       OR ORebs IS NULL OR DRebs IS NULL OR Tot_Reb IS NULL OR AST IS NULL OR "TO" IS NULL OR STL IS NULL
       OR BLK IS NULL OR Fouls IS NULL
    UNION ALL SELECT source_file, line_no, arrived_at, 'bad_points' FROM checked WHERE PTS <> 2 * FGM + FG3 + FT
    UNION ALL SELECT source_file, line_no, arrived_at, 'bad_rebounds' FROM checked WHERE Tot_Reb <> ORebs + DRebs
    UNION ALL SELECT source_file, line_no, arrived_at, 'null_time' FROM checked WHERE Time IS NULL
    UNION ALL SELECT source_file, line_no, arrived_at, 'date_mismatch' FROM checked
        WHERE Date IS DISTINCT FROM Folder_Date
    UNION ALL SELECT source_file, line_no, arrived_at, 'missing_totals' FROM checked WHERE n_totals < 2
)"""

PLAY_QUARANTINE_SQL = f"""WITH {current_cte('play_lines', 'cur_plays')}
SELECT source_file, line_no, arrived_at, reason FROM (
    SELECT source_file, line_no, arrived_at, 'bad_clock' AS reason FROM cur_plays
    WHERE NOT coalesce(regexp_full_match(TimeLeft, '[0-9]+:[0-9]+')
                       AND CAST(string_split(TimeLeft, ':')[2] AS BIGINT) < 60, false)
    UNION ALL SELECT source_file, line_no, arrived_at, 'bad_score' FROM cur_plays
        WHERE Score IS NULL OR NOT regexp_full_match(Score, '[0-9]+-[0-9]+')
    UNION ALL SELECT source_file, line_no, arrived_at, 'bad_action' FROM cur_plays
        WHERE NOT coalesce(Action IN ('Three Point Jumper', 'Two Point Jumper', 'Layup', 'Dunk', 'Tip In',
            'Free Throw', 'Assist', 'Defensive Rebound', 'Offensive Rebound', 'Deadball Rebound', 'Turnover',
            'Steal', 'Block', 'Foul', 'Timeout', 'Enters Game', 'Leaves Game'), false)
    UNION ALL SELECT source_file, line_no, arrived_at, 'bad_status' FROM cur_plays
        WHERE Status IS NOT NULL AND Status NOT IN ('made', 'missed')
    UNION ALL SELECT source_file, line_no, arrived_at, 'null_time' FROM cur_plays WHERE Time IS NULL
    UNION ALL SELECT source_file, line_no, arrived_at, 'date_mismatch' FROM cur_plays
        WHERE Date IS DISTINCT FROM Folder_Date
)"""

GAME_COPY_AGREEMENT_SQL = f"""WITH {home_away_cte()}, {plays_cte()},
counts AS (SELECT Gender, Year, Division, File_Team, Date, count(*) AS n FROM plays GROUP BY ALL),
copies AS (SELECT DISTINCT Gender, Year, Division, File_Team, Date, Home_Team, Away_Team FROM home_away),
per_copy AS (
    SELECT c.Gender, c.Year, c.Date, c.Home_Team, c.Away_Team, c.File_Team, coalesce(n, 0) AS n
    FROM copies c LEFT JOIN counts p ON c.Gender = p.Gender AND c.Year = p.Year AND c.Division = p.Division
        AND c.File_Team = p.File_Team AND c.Date = p.Date
)
SELECT Gender, Year, Date, Home_Team, Away_Team, count(DISTINCT File_Team) AS copies,
    min(n) AS min_plays, max(n) AS max_plays, min(n) = max(n) AS agree
FROM per_copy GROUP BY Gender, Year, Date, Home_Team, Away_Team"""


def _arrivals(table: str, kind: str) -> str:
    return f"""{kind} AS (
    SELECT string_split(source_file, '/')[-6] AS Gender, string_split(source_file, '/')[-5] AS Year,
        string_split(source_file, '/')[-4] AS Division, url_decode(string_split(source_file, '/')[-3]) AS File_Team,
        replace(string_split(source_file, '/')[-2], '.', '/') AS Date,
        max(arrived_at) AS {kind}_arrived_at, count(DISTINCT (source_file, arrived_at)) AS {kind}_n
    FROM {table} GROUP BY ALL
)"""


GAME_INVENTORY_SQL = f"""WITH {_arrivals('box_lines', 'box')}, {_arrivals('play_lines', 'plays')},
{_arrivals('score_lines', 'score')},
keys AS (
    SELECT Gender, Year, Division, File_Team, Date FROM box UNION
    SELECT Gender, Year, Division, File_Team, Date FROM plays UNION
    SELECT Gender, Year, Division, File_Team, Date FROM score
)
SELECT k.Gender, k.Year, k.Division, k.File_Team, k.Date, box_arrived_at, plays_arrived_at, score_arrived_at,
    CAST(coalesce(box_n, 0) + coalesce(plays_n, 0) + coalesce(score_n, 0) AS BIGINT) AS deliveries
FROM keys k
LEFT JOIN box b ON k.Gender IS NOT DISTINCT FROM b.Gender AND k.Year IS NOT DISTINCT FROM b.Year
    AND k.Division IS NOT DISTINCT FROM b.Division AND k.File_Team IS NOT DISTINCT FROM b.File_Team
    AND k.Date IS NOT DISTINCT FROM b.Date
LEFT JOIN plays p ON k.Gender IS NOT DISTINCT FROM p.Gender AND k.Year IS NOT DISTINCT FROM p.Year
    AND k.Division IS NOT DISTINCT FROM p.Division AND k.File_Team IS NOT DISTINCT FROM p.File_Team
    AND k.Date IS NOT DISTINCT FROM p.Date
LEFT JOIN score s ON k.Gender IS NOT DISTINCT FROM s.Gender AND k.Year IS NOT DISTINCT FROM s.Year
    AND k.Division IS NOT DISTINCT FROM s.Division AND k.File_Team IS NOT DISTINCT FROM s.File_Team
    AND k.Date IS NOT DISTINCT FROM s.Date"""

REDELIVERED_FILES_SQL = """WITH lines AS (
    SELECT source_file, arrived_at, line_no FROM box_lines UNION ALL
    SELECT source_file, arrived_at, line_no FROM play_lines UNION ALL
    SELECT source_file, arrived_at, line_no FROM score_lines
),
deliveries AS (
    SELECT source_file, arrived_at, count(DISTINCT line_no) AS n FROM lines GROUP BY ALL
)
SELECT source_file, count(*) AS deliveries, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
    arg_min(n, arrived_at) AS first_lines, arg_max(n, arrived_at) AS last_lines
FROM deliveries GROUP BY source_file HAVING count(*) > 1"""
