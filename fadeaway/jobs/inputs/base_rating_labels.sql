-- uses: kept_base_ratings
SELECT
    player_id, season,
    lead(dpm, 1) OVER career AS target_dpm_1y,
    lead(dpm, 2) OVER career AS target_dpm_2y,
    lead(dpm, 3) OVER career AS target_dpm_3y,
    lead(dpm, 4) OVER career AS target_dpm_4y,
    lead(dpm, 5) OVER career AS target_dpm_5y
FROM kept_base_ratings
WINDOW career AS (PARTITION BY player_id ORDER BY season)
