"""DuckDB statements of what the assist reports return (matches written as a plain join)."""

from courtstats.functions.sqlparts import plays_cte

_MATCHES = f"""WITH {plays_cte()},
matches AS (
    SELECT s.Gender, s.Division, s.Year, s.Team, s.Action, s.Player AS ScoringPlayer, a.Player AS AssistingPlayer
    FROM plays s JOIN plays a
      ON s.Date = a.Date AND s.Seconds_Left = a.Seconds_Left AND s.Division = a.Division
     AND s.Gender = a.Gender AND s.Team = a.Team AND s.File_Team = a.File_Team
    WHERE s.Action IN ('Three Point Jumper', 'Two Point Jumper', 'Layup', 'Dunk') AND a.Action = 'Assist'
)"""

ASSISTS_BY_ACTION_SQL = f"""{_MATCHES},
counts AS (
    SELECT Action, count(*) FILTER (WHERE Status = 'made') AS count_made,
        count(*) FILTER (WHERE Status = 'missed') AS count_missed
    FROM plays GROUP BY Action HAVING count_made > 0 AND count_missed > 0
),
assisted AS (SELECT Action, count(*) AS TotalAssists FROM matches GROUP BY Action)
SELECT coalesce(c.Action, m.Action) AS Action,
    CAST(coalesce(count_missed, 0) AS BIGINT) AS count_missed,
    CAST(coalesce(count_made, 0) AS BIGINT) AS count_made,
    CAST(coalesce(count_made, 0) + coalesce(count_missed, 0) AS BIGINT) AS attempts,
    CAST(coalesce(TotalAssists, 0) AS BIGINT) AS TotalAssists,
    coalesce(CAST(coalesce(TotalAssists, 0) AS DOUBLE) / NULLIF(coalesce(count_made, 0), 0), 0.0) AS PercentAssisted
FROM counts c FULL JOIN assisted m ON c.Action = m.Action"""

_PAIRS = f"""{_MATCHES},
pairs AS (
    SELECT Gender, Division, Year, Team, ScoringPlayer, AssistingPlayer, count(*) AS TotalAssists
    FROM matches GROUP BY Gender, Division, Year, Team, ScoringPlayer, AssistingPlayer
)"""

ASSISTS_BY_PLAYER_SQL = f"""{_PAIRS}
SELECT * FROM pairs WHERE TotalAssists > 50 ORDER BY TotalAssists DESC"""

TOP_ASSIST_PAIRS_PER_TEAM_SQL = f"""{_PAIRS}
SELECT * FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY Gender, Division, Year, Team ORDER BY TotalAssists DESC) AS INTEGER) AS rank
    FROM pairs
) WHERE rank <= 3"""

TEAM_ASSIST_SHARE_SQL = f"""WITH {plays_cte()},
counts AS (
    SELECT Gender, Year, Team,
        count(*) FILTER (WHERE Status = 'made' AND Action IN
            ('Three Point Jumper', 'Two Point Jumper', 'Layup', 'Dunk', 'Tip In')) AS made_fg,
        count(*) FILTER (WHERE Action = 'Assist') AS assists
    FROM plays GROUP BY Gender, Year, Team
)
SELECT *, CAST(assists AS DOUBLE) / NULLIF(made_fg, 0) AS assisted_share
FROM counts WHERE made_fg > 0 OR assists > 0"""
