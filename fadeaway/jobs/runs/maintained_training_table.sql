-- The training table from the refreshed game log, impact ratings and draft cache.
-- input: game_logs is game_log_upsert
-- input: impact_exports is merged_impact_exports
-- input: draft_picks is downloaded_draft_picks
-- uses: training_table
FROM training_table
