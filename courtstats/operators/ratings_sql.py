"""DuckDB statements of what the season rating reports return."""

from courtstats.functions.sqlparts import season_stats_cte

TEAM_SEASON_STATS_SQL = f"WITH {season_stats_cte()} SELECT * FROM season_stats"

LEAGUE_SUMMARY_SQL = f"""WITH {season_stats_cte()}
SELECT Gender, Year, Division, avg(PPP) AS PPP, avg(FTr) AS FTr, avg("3PAr") AS "3PAr",
    avg("eFG%") AS "eFG%", avg(Pace) AS Pace, avg("OREB%") AS "OReb%", avg("DREB%") AS "DReb%"
FROM season_stats GROUP BY Gender, Year, Division"""

NET_RATING_LEADERS_SQL = f"""WITH {season_stats_cte()}
SELECT * FROM (
    SELECT Gender, Year, Division, Team, NetRtg,
        CAST(rank() OVER (PARTITION BY Gender, Year, Division ORDER BY NetRtg DESC) AS INTEGER) AS rank
    FROM season_stats WHERE NetRtg IS NOT NULL
) WHERE rank <= 5"""

NET_RATING_PERCENTILES_SQL = f"""WITH {season_stats_cte()}
SELECT Gender, Year, Division, Team, NetRtg,
    percent_rank() OVER (PARTITION BY Gender, Year, Division ORDER BY NetRtg) AS pct_rank
FROM season_stats WHERE NetRtg IS NOT NULL"""

SEASON_STANDINGS_SQL = f"""WITH {season_stats_cte()},
pct AS (
    SELECT Gender, Year, Division, Team, Win, Loss,
        CAST(Win AS DOUBLE) / NULLIF(Win + Loss, 0) AS win_pct
    FROM season_stats
)
SELECT *, CAST(CASE WHEN win_pct IS NOT NULL THEN
        rank() OVER (PARTITION BY Gender, Year, Division ORDER BY win_pct DESC NULLS LAST) END AS INTEGER) AS standing
FROM pct"""
