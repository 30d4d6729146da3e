-- The training table from the downloads alone.
-- input: game_logs is downloaded_game_logs
-- input: base_ratings is downloaded_base_ratings
-- input: draft_picks is downloaded_draft_picks
-- input: impact_exports is downloaded_impact_exports
-- input: actual_exports is downloaded_actual_exports
-- uses: training_table
FROM training_table JOIN (SELECT player_id, season, extras FROM base_ratings) USING (player_id, season)
