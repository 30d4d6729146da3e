-- The training table once the downloads are merged into the inputs.
-- input: game_logs is merged_game_logs
-- input: base_ratings is merged_base_ratings
-- input: impact_exports is merged_impact_exports
-- input: actual_exports is merged_actual_exports
-- uses: training_table
FROM training_table
