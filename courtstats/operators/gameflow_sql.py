"""DuckDB statements of what the game-flow reports return."""

from courtstats.functions.sqlparts import PERIOD_MINUTES_SQL, SHOT_VALUE_SQL, current_cte, sql_int

_SCORED = f"""WITH {current_cte('play_lines', 'cur_plays')},
scored AS (
    SELECT *,
        CASE WHEN regexp_full_match(Score, '[0-9]+-[0-9]+') THEN {sql_int("string_split(Score, '-')[1]")} END AS a,
        CASE WHEN regexp_full_match(Score, '[0-9]+-[0-9]+') THEN {sql_int("string_split(Score, '-')[2]")} END AS h
    FROM cur_plays
)"""

LEAD_CHANGES_SQL = f"""{_SCORED},
led AS (
    SELECT *, CASE WHEN h > a THEN 1 WHEN a > h THEN -1 END AS leader FROM scored
),
prev AS (
    SELECT *, last_value(leader IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_leader
    FROM led
)
SELECT Gender, Year, Division, File_Team, Folder_Date AS Date,
    CAST(count(*) FILTER (WHERE leader IS NOT NULL AND leader <> prev_leader) AS INTEGER) AS lead_changes,
    coalesce(max(greatest(h - a, 0)), 0) AS largest_home_lead,
    coalesce(max(greatest(a - h, 0)), 0) AS largest_away_lead
FROM prev GROUP BY source_file, Gender, Year, Division, File_Team, Folder_Date"""

COMEBACK_WINS_SQL = f"""{_SCORED},
per_game AS (
    SELECT source_file, Gender, Year, Division, File_Team, Folder_Date AS Date,
        arg_max(a, line_no) AS fa, arg_max(h, line_no) AS fh, max(a - h) AS away_lead, max(h - a) AS home_lead
    FROM scored WHERE a IS NOT NULL AND h IS NOT NULL
    GROUP BY ALL
),
decided AS (
    SELECT *, CASE WHEN fh > fa THEN 'home' WHEN fa > fh THEN 'away' END AS winner FROM per_game
)
SELECT Gender, Year, Division, File_Team, Date, winner, CAST(abs(fh - fa) AS INTEGER) AS final_margin,
    CAST(CASE WHEN winner = 'home' THEN greatest(away_lead, 0) ELSE greatest(home_lead, 0) END AS INTEGER)
        AS largest_deficit
FROM decided
WHERE winner IS NOT NULL
  AND CASE WHEN winner = 'home' THEN greatest(away_lead, 0) ELSE greatest(home_lead, 0) END >= 10"""

SCORING_RUNS_SQL = f"""WITH {current_cte('play_lines', 'cur_plays')},
scoring AS (
    SELECT source_file, Gender, Year, Division, File_Team, Folder_Date, line_no, Team,
        CASE WHEN Status = 'made' THEN {SHOT_VALUE_SQL.format(a='Action')} ELSE 0 END AS pts
    FROM cur_plays
),
flagged AS (
    SELECT *, CASE WHEN lag(Team) OVER (PARTITION BY source_file ORDER BY line_no) = Team THEN 0 ELSE 1 END AS new_run
    FROM scoring WHERE pts > 0
),
runs AS (
    SELECT *, sum(new_run) OVER (PARTITION BY source_file ORDER BY line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM flagged
),
totals AS (
    SELECT source_file, Gender, Year, Division, File_Team, Folder_Date, Team, run, sum(pts) AS run_pts
    FROM runs GROUP BY ALL
)
SELECT Gender, Year, Division, File_Team, Folder_Date AS Date, Team, CAST(max(run_pts) AS BIGINT) AS longest_run
FROM totals GROUP BY source_file, Gender, Year, Division, File_Team, Folder_Date, Team"""

_ELAPSED = f"""(CASE Period WHEN '1st Half' THEN 1200 WHEN '2nd Half' THEN 2400 WHEN '1st Period' THEN 600
    WHEN '2nd Period' THEN 1200 WHEN '3rd Period' THEN 1800 WHEN '4th Period' THEN 2400
    ELSE CASE WHEN regexp_full_match(Period, '[0-9]+(st|nd|rd|th) OT')
              THEN 2400 + 300 * CAST(regexp_extract(Period, '^([0-9]+)', 1) AS INTEGER) END END
  - (60 * {sql_int("string_split(TimeLeft, ':')[1]")} + {sql_int("string_split(TimeLeft, ':')[2]")}))"""

SCORING_DROUGHTS_SQL = f"""WITH {current_cte('play_lines', 'cur_plays')},
timed AS (
    SELECT source_file, Gender, Year, Division, File_Team, Folder_Date, Team, line_no, {_ELAPSED} AS t
    FROM cur_plays
    WHERE Status = 'made'
      AND Action IN ('Three Point Jumper', 'Two Point Jumper', 'Layup', 'Dunk', 'Tip In', 'Free Throw')
),
gaps AS (
    SELECT *, t - coalesce(lag(t) OVER (PARTITION BY source_file, Team ORDER BY line_no), 0) AS gap
    FROM timed WHERE t IS NOT NULL
)
SELECT Gender, Year, Division, File_Team, Folder_Date AS Date, Team, CAST(max(gap) AS INTEGER) AS longest_drought
FROM gaps GROUP BY source_file, Gender, Year, Division, File_Team, Folder_Date, Team"""

MARGIN_CHECKPOINTS_SQL = f"""{_SCORED},
kept AS (
    SELECT source_file, line_no, h - a AS m,
        60 * {sql_int("string_split(TimeLeft, ':')[1]")} + {sql_int("string_split(TimeLeft, ':')[2]")}
          + 60 * ({PERIOD_MINUTES_SQL.format(p='Period')}) AS s
    FROM scored WHERE NOT ends_with(Period, 'OT') AND a IS NOT NULL AND h IS NOT NULL
),
files AS (SELECT DISTINCT source_file, Gender, Year, Division, File_Team, Folder_Date FROM scored),
grid AS (SELECT f.*, c.checkpoint FROM files f, (SELECT unnest([2100, 1800, 1500, 1200, 900, 600, 300, 0]) AS checkpoint) c)
SELECT g.Gender, g.Year, g.Division, g.File_Team, g.Folder_Date AS Date, CAST(g.checkpoint AS INTEGER) AS checkpoint,
    CAST((SELECT arg_max(k.m, k.line_no) FROM kept k
          WHERE k.source_file = g.source_file AND k.s >= g.checkpoint AND k.s IS NOT NULL) AS INTEGER) AS home_margin
FROM grid g"""
