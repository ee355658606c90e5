"""DuckDB statements of what the game-level reports return."""

from courtstats.functions.sqlparts import home_away_cte, team_games_cte

_DAY = "(CASE WHEN regexp_full_match({d}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({d}, '%m/%d/%Y') END)"

_LOG = f"""WITH {team_games_cte()},
log AS (
    SELECT Gender, Year, Division, Team, Date, Time, opp_Team, PTS, opp_PTS,
        CASE WHEN PTS > opp_PTS THEN 'W' WHEN PTS < opp_PTS THEN 'L' ELSE 'T' END AS result,
        CAST(row_number() OVER w AS INTEGER) AS game_no,
        count(*) FILTER (WHERE PTS > opp_PTS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wins,
        count(*) FILTER (WHERE PTS < opp_PTS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS losses
    FROM team_games WHERE Team = File_Team
    WINDOW w AS (PARTITION BY Gender, Year, Division, Team
                 ORDER BY {_DAY.format(d='Date')} ASC NULLS LAST, Time ASC NULLS LAST, opp_Team ASC NULLS LAST,
                          PTS, opp_PTS)
)"""

TEAM_GAME_LOG_SQL = f"{_LOG} SELECT * FROM log"

ROLLING_FORM_SQL = f"""{_LOG}
SELECT Gender, Year, Division, Team, game_no,
    avg(CAST(PTS - opp_PTS AS DOUBLE)) OVER w AS avg_margin_last5,
    CAST(count(*) FILTER (WHERE result = 'W') OVER w AS INTEGER) AS wins_last5
FROM log
WINDOW w AS (PARTITION BY Gender, Year, Division, Team ORDER BY game_no ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

WIN_STREAKS_SQL = f"""{_LOG},
islands AS (
    SELECT *, game_no - row_number() OVER (PARTITION BY Gender, Year, Division, Team, result ORDER BY game_no) AS island
    FROM log
),
runs AS (
    SELECT Gender, Year, Division, Team, result, island, count(*) AS len
    FROM islands GROUP BY ALL
)
SELECT Gender, Year, Division, Team,
    CAST(coalesce(max(len) FILTER (WHERE result = 'W'), 0) AS INTEGER) AS longest_win_streak,
    CAST(coalesce(max(len) FILTER (WHERE result = 'L'), 0) AS INTEGER) AS longest_loss_streak
FROM runs GROUP BY Gender, Year, Division, Team"""

REST_DAYS_EFFECT_SQL = f"""{_LOG},
prev AS (
    SELECT l.Gender, l.result,
        CAST(least(date_diff('day', CAST({_DAY.format(d='p.Date')} AS DATE), CAST({_DAY.format(d='l.Date')} AS DATE)), 7)
             AS INTEGER) AS rest_days
    FROM log l JOIN log p
      ON l.Gender = p.Gender AND l.Year = p.Year AND l.Division = p.Division AND l.Team = p.Team
     AND p.game_no = l.game_no - 1
    WHERE {_DAY.format(d='l.Date')} IS NOT NULL AND {_DAY.format(d='p.Date')} IS NOT NULL
)
SELECT Gender, rest_days, count(*) AS games, count(*) FILTER (WHERE result = 'W') AS wins,
    CAST(count(*) FILTER (WHERE result = 'W') AS DOUBLE) / count(*) AS win_share
FROM prev GROUP BY Gender, rest_days"""

_GAMES = """games AS (
    SELECT DISTINCT Gender, Year, Date, Time, least(Team, opp_Team) AS team_a, greatest(Team, opp_Team) AS team_b,
        CASE WHEN Team < opp_Team THEN PTS ELSE opp_PTS END AS a_pts,
        CASE WHEN Team < opp_Team THEN opp_PTS ELSE PTS END AS b_pts
    FROM team_games
)"""

HEAD_TO_HEAD_SQL = f"""WITH {team_games_cte()}, {_GAMES}
SELECT Gender, team_a, team_b, count(*) AS games, count(*) FILTER (WHERE a_pts > b_pts) AS a_wins,
    count(*) FILTER (WHERE b_pts > a_pts) AS b_wins, CAST(sum(a_pts) AS BIGINT) AS a_points,
    CAST(sum(b_pts) AS BIGINT) AS b_points
FROM games GROUP BY Gender, team_a, team_b"""

HOME_COURT_ADVANTAGE_SQL = f"""WITH {team_games_cte()}, {home_away_cte()}
SELECT g.Gender, g.Year, g.Division, count(*) AS games, count(*) FILTER (WHERE PTS > opp_PTS) AS home_wins,
    CAST(count(*) FILTER (WHERE PTS > opp_PTS) AS DOUBLE) / count(*) AS home_win_share,
    avg(CAST(PTS - opp_PTS AS DOUBLE)) AS avg_home_margin
FROM team_games g JOIN home_away h
  ON g.File_Team = h.File_Team AND g.Date = h.Date AND g.Gender = h.Gender AND g.Division = h.Division
 AND g.Year = h.Year
WHERE g.Team = h.Home_Team AND g.Team = g.File_Team
GROUP BY g.Gender, g.Year, g.Division"""

GAME_PACE_SQL = f"""WITH {team_games_cte()},
p AS (
    SELECT Gender, Year, Division, Date, Time, File_Team, Team, opp_Team,
        CAST(FGA AS DOUBLE) + CAST("TO" AS DOUBLE) + 0.475::DOUBLE * FTA - ORebs AS poss,
        CAST(opp_FGA AS DOUBLE) + CAST(opp_TO AS DOUBLE) + 0.475::DOUBLE * opp_FTA - opp_ORebs AS opp_poss
    FROM team_games WHERE Team = File_Team
)
SELECT *, (poss + opp_poss) / 2 AS pace FROM p"""
