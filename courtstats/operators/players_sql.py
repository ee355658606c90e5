"""DuckDB statements of what the exact player reports return."""

from courtstats.functions.sqlparts import current_cte

_PLAYER_GAMES = f"""WITH {current_cte('box_lines', 'cur_box')},
player_games AS (
    SELECT Gender, Year, Date, Team, Player,
        max(CASE WHEN regexp_full_match(MP, '[0-9]+:[0-9]{{2}}')
                 THEN CAST(split_part(MP, ':', 1) AS DOUBLE) + CAST(split_part(MP, ':', 2) AS DOUBLE) / 60 END) AS minutes,
        max(PTS) AS PTS, max(FGM) AS FGM, max(FGA) AS FGA, max(FG3) AS FG3, max(FG3A) AS FG3A, max(FT) AS FT,
        max(FTA) AS FTA, max(Tot_Reb) AS Tot_Reb, max(AST) AS AST, max("TO") AS "TO", max(STL) AS STL,
        max(BLK) AS BLK, max(Fouls) AS Fouls
    FROM cur_box WHERE Player <> 'Totals'
    GROUP BY Gender, Year, Date, Team, Player
),
season AS (
    SELECT Gender, Year, Team, Player, count(*) AS games, coalesce(sum(minutes), 0.0) AS minutes,
        CAST(coalesce(sum(PTS), 0) AS BIGINT) AS PTS, CAST(coalesce(sum(FGM), 0) AS BIGINT) AS FGM,
        CAST(coalesce(sum(FGA), 0) AS BIGINT) AS FGA, CAST(coalesce(sum(FG3), 0) AS BIGINT) AS "3FG",
        CAST(coalesce(sum(FG3A), 0) AS BIGINT) AS "3FGA", CAST(coalesce(sum(FT), 0) AS BIGINT) AS FT,
        CAST(coalesce(sum(FTA), 0) AS BIGINT) AS FTA, CAST(coalesce(sum(Tot_Reb), 0) AS BIGINT) AS Tot_Reb,
        CAST(coalesce(sum(AST), 0) AS BIGINT) AS AST, CAST(coalesce(sum("TO"), 0) AS BIGINT) AS "TO",
        CAST(coalesce(sum(STL), 0) AS BIGINT) AS STL, CAST(coalesce(sum(BLK), 0) AS BIGINT) AS BLK,
        CAST(coalesce(sum(Fouls), 0) AS BIGINT) AS Fouls
    FROM player_games GROUP BY Gender, Year, Team, Player
)"""

PLAYER_SEASON_TOTALS_SQL = f"{_PLAYER_GAMES} SELECT * FROM season"

PLAYER_SCORING_LEADERS_SQL = f"""{_PLAYER_GAMES}
SELECT * FROM (
    SELECT Gender, Year, Team, Player, games, PTS, CAST(PTS AS DOUBLE) / games AS ppg,
        CAST(rank() OVER (PARTITION BY Gender, Year ORDER BY CAST(PTS AS DOUBLE) / games DESC) AS INTEGER) AS rank
    FROM season WHERE games >= 10
) WHERE rank <= 10"""

SINGLE_GAME_HIGHS_SQL = f"""WITH {current_cte('box_lines', 'cur_box')},
games AS (
    SELECT Gender, Year, Date, Team, Player, CAST(max(PTS) AS BIGINT) AS PTS
    FROM cur_box WHERE Player <> 'Totals' AND PTS IS NOT NULL
    GROUP BY Gender, Year, Date, Team, Player
)
SELECT * FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY Gender, Year ORDER BY PTS DESC) AS INTEGER) AS rank FROM games
) WHERE rank <= 10"""

LINEUP_USAGE_SQL = f"""WITH {current_cte('play_lines', 'cur_plays')},
named AS (
    SELECT Gender, Year, Team, regexp_replace(source_file, '/[^/]*$', '') AS folder,
        array_to_string(list_sort(list_filter(list_transform(string_split(Lineup, '|'), lambda x: trim(x)), lambda x: x <> '')),
                        ' | ') AS lineup
    FROM cur_plays WHERE Lineup IS NOT NULL
)
SELECT Gender, Year, Team, lineup, count(*) AS plays, count(DISTINCT folder) AS game_copies
FROM named GROUP BY Gender, Year, Team, lineup"""
