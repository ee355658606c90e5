"""DuckDB statement of what the win-prediction rows return."""

from courtstats.functions.sqlparts import home_away_cte, plays_cte, season_stats_cte
from courtstats.schemas import RATINGS

_HOME = ", ".join(f'h."{r}" AS "{r}_Home"' for r in RATINGS)
_AWAY = ", ".join(f'a."{r}" AS "{r}_Away"' for r in RATINGS)

WIN_FEATURES_SQL = f"""WITH {season_stats_cte()}, {home_away_cte()}, {plays_cte()},
labels AS (
    SELECT DISTINCT g.File_Team, g.Date, g.Gender, g.Division, g.Year, h.Home_Team, h.Away_Team,
        CASE WHEN (g.PTS > g.opp_PTS AND g.Team = h.Home_Team) OR (g.PTS <= g.opp_PTS AND g.Team <> h.Home_Team)
             THEN 1 ELSE 0 END AS Home_Team_Win
    FROM team_games g JOIN home_away h
      ON g.File_Team = h.File_Team AND g.Date = h.Date AND g.Gender = h.Gender AND g.Division = h.Division
     AND g.Year = h.Year
),
states AS (
    SELECT DISTINCT p.Year, p.Gender, p.Division, p.Date, l.Home_Team, l.Away_Team, p.Seconds_Left, p.Action,
        p.Status, p.Home_Score, p.Away_Score, p.Home_Margin, l.Home_Team_Win
    FROM plays p JOIN labels l
      ON p.Gender = l.Gender AND p.Year = l.Year AND p.Division = l.Division AND p.File_Team = l.File_Team
     AND p.Date = l.Date
    WHERE p.Year = '2017'
)
SELECT s.*, {_HOME}, {_AWAY}
FROM states s
JOIN season_stats h ON s.Gender = h.Gender AND s.Division = h.Division AND s.Year = h.Year AND s.Home_Team = h.Team
JOIN season_stats a ON s.Gender = a.Gender AND s.Division = a.Division AND s.Year = a.Year AND s.Away_Team = a.Team
ORDER BY s.Year DESC, s.Gender DESC, s.Division DESC, s.Date DESC, s.Home_Team DESC, s.Away_Team DESC,
    s.Seconds_Left DESC"""
