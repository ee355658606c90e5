"""DuckDB statements of what the shooting reports return."""

from courtstats.functions.sqlparts import SHOT_VALUE_SQL, plays_cte

_CELLS = f"""WITH {plays_cte()},
cells AS (
    SELECT Action, Shot_Clock,
        count(*) FILTER (WHERE Status = 'made') AS made,
        count(*) FILTER (WHERE Status = 'missed') AS missed
    FROM plays GROUP BY Action, Shot_Clock
    HAVING Action IS NOT NULL AND Shot_Clock IS NOT NULL AND made > 0 AND missed > 0
)"""

PPS_BY_ACTION_SQL = f"""{_CELLS}
SELECT Action, CAST(sum(made) AS BIGINT) AS total_made, CAST(sum(made + missed) AS BIGINT) AS total_attempts,
    CAST(sum(made * ({SHOT_VALUE_SQL.format(a='Action')})) AS BIGINT) AS total_points,
    CAST(sum(made * ({SHOT_VALUE_SQL.format(a='Action')})) AS DOUBLE) / sum(made + missed) AS PPS
FROM cells GROUP BY Action"""

PPS_BY_SHOT_CLOCK_SQL = f"""{_CELLS}
SELECT Shot_Clock, CAST(sum(made) AS BIGINT) AS total_made, CAST(sum(made + missed) AS BIGINT) AS total_attempts,
    CAST(sum(made * ({SHOT_VALUE_SQL.format(a='Action')})) AS BIGINT) AS total_points,
    CAST(sum(made * ({SHOT_VALUE_SQL.format(a='Action')})) AS DOUBLE) / sum(made + missed) AS PPS
FROM cells GROUP BY Shot_Clock ORDER BY Shot_Clock"""

_SHOTS = """shots AS (
    SELECT * FROM plays
    WHERE Action IN ('Three Point Jumper', 'Two Point Jumper', 'Layup', 'Dunk', 'Tip In', 'Free Throw')
      AND Status IN ('made', 'missed')
)"""

CLUTCH_PPS_SQL = f"""WITH {plays_cte()}, {_SHOTS}
SELECT Gender, Year, Team, count(*) AS attempts, count(*) FILTER (WHERE Status = 'made') AS made,
    CAST(sum(CASE WHEN Status = 'made' THEN {SHOT_VALUE_SQL.format(a='Action')} ELSE 0 END) AS BIGINT) AS points,
    CAST(sum(CASE WHEN Status = 'made' THEN {SHOT_VALUE_SQL.format(a='Action')} ELSE 0 END) AS DOUBLE) / count(*) AS pps
FROM shots WHERE Seconds_Left <= 300 AND Home_Margin BETWEEN -5 AND 5
GROUP BY Gender, Year, Team"""

TEAM_SHOT_MIX_SQL = f"""WITH {plays_cte()}, {_SHOTS},
per_action AS (
    SELECT Gender, Year, Team, Action, count(*) AS attempts, count(*) FILTER (WHERE Status = 'made') AS made
    FROM shots GROUP BY Gender, Year, Team, Action
)
SELECT *, CAST(attempts AS DOUBLE) / sum(attempts) OVER (PARTITION BY Gender, Year, Team) AS share,
    CAST(made AS DOUBLE) / attempts AS fg_pct
FROM per_action"""

PLAYER_SHOOTING_BY_ACTION_SQL = f"""WITH {plays_cte()}, {_SHOTS}
SELECT Gender, Year, Team, Player, Action, count(*) AS attempts, count(*) FILTER (WHERE Status = 'made') AS made,
    CAST(count(*) FILTER (WHERE Status = 'made') AS DOUBLE) / count(*) AS fg_pct
FROM shots WHERE Player IS NOT NULL AND Player <> 'TEAM'
GROUP BY Gender, Year, Team, Player, Action"""

TEAM_SHOT_CLOCK_PROFILE_SQL = f"""WITH {plays_cte()}
SELECT Gender, Year, Team, count(*) AS attempts, avg(Shot_Clock) AS avg_shot_clock,
    CAST(count(*) FILTER (WHERE Shot_Clock <= 5) AS DOUBLE) / count(*) AS late_share,
    CAST(sum(CASE WHEN Shot_Clock <= 5 AND Status = 'made' THEN {SHOT_VALUE_SQL.format(a='Action')} ELSE 0 END) AS DOUBLE)
        / NULLIF(count(*) FILTER (WHERE Shot_Clock <= 5), 0) AS late_pps
FROM plays
WHERE Action IN ('Three Point Jumper', 'Two Point Jumper', 'Layup', 'Dunk', 'Tip In')
  AND Status IN ('made', 'missed') AND Shot_Clock IS NOT NULL
GROUP BY Gender, Year, Team"""
