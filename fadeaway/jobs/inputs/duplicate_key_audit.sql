-- uses: decoded_logs, fresh_impact_rows
WITH contents AS (
    SELECT
        'game_logs' AS source, player_id, game_id AS sub_key,
        [season_year, game_date, team_abbreviation, wl] AS texts,
        [min, pts, ast, oreb, dreb, stl, blk, tov, fga, fg3a, fta, ftm, fg3m] AS numbers
    FROM decoded_logs
    UNION ALL
    SELECT 'base_ratings', player_id, season::TEXT, [player_name, team_name, notes], [age, dpm, o_dpm, d_dpm]
    FROM base_ratings
    UNION ALL
    SELECT 'draft_picks', player_id, '', [player_name, draft_year, team_city], [round_number, round_pick, overall_pick]
    FROM draft_picks
    UNION ALL
    SELECT 'impact_exports', player_id, season::TEXT, [], [o_impact, d_impact, impact, p_usg] FROM fresh_impact_rows
    UNION ALL
    SELECT 'actual_exports', player_id, season::TEXT, [], [off, def, tot] FROM actual_exports WHERE seasontype = 2
)
SELECT
    source, player_id, sub_key,
    count(*) AS copies,
    count(DISTINCT (texts, [if(isnan(number), NULL, number) FOR number IN numbers])) AS variants
FROM contents
WHERE player_id IS NOT NULL
GROUP BY source, player_id, sub_key
HAVING copies > 1
