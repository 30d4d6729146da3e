-- uses: label_cases
PIVOT (
    SELECT
        player_id, season,
        unnest(['target_', 'raw_target_']) || rating || '_' || horizon || 'y' AS name,
        unnest([coalesce(raw, level + distance * pow(0.85, horizon)), raw]) AS value
    FROM label_cases
)
ON name IN (
    'target_impact_1y', 'target_impact_2y', 'target_impact_3y', 'target_impact_4y', 'target_impact_5y',
    'target_actual_1y', 'target_actual_2y', 'target_actual_3y', 'target_actual_4y', 'target_actual_5y',
    'target_dpm_1y', 'target_dpm_2y', 'target_dpm_3y', 'target_dpm_4y', 'target_dpm_5y',
    'raw_target_impact_1y', 'raw_target_impact_2y', 'raw_target_impact_3y',
    'raw_target_impact_4y', 'raw_target_impact_5y',
    'raw_target_actual_1y', 'raw_target_actual_2y', 'raw_target_actual_3y',
    'raw_target_actual_4y', 'raw_target_actual_5y',
    'raw_target_dpm_1y', 'raw_target_dpm_2y', 'raw_target_dpm_3y', 'raw_target_dpm_4y', 'raw_target_dpm_5y'
)
USING max(value)
