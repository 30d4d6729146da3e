-- uses: load_game_log_files, load_base_rating_files, draft_cache_refresh, load_impact_files, load_actual_files
SELECT 'game_logs' AS source, count(DISTINCT (player_id, game_id)) AS row_count, count(DISTINCT player_id) AS players
FROM load_game_log_files
UNION ALL
SELECT 'base_ratings', count(DISTINCT (player_id, season)), count(DISTINCT player_id) FROM load_base_rating_files
UNION ALL
SELECT 'draft_picks', count(DISTINCT (player_id, draft_year)), count(DISTINCT player_id)
FROM draft_cache_refresh
WHERE mode = 'refreshed'
UNION ALL
SELECT 'impact_exports', count(*), count(DISTINCT player_id) FROM load_impact_files
UNION ALL
SELECT 'actual_exports', count(*), count(DISTINCT player_id) FROM load_actual_files
