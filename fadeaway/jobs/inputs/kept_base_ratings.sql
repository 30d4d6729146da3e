-- The first base rating row of each player and season.
SELECT
    player_id, season, player_name, team_name,
    if(isnan(age), NULL, age) AS age,
    if(isnan(dpm), NULL, dpm) AS dpm,
    if(isnan(o_dpm), NULL, o_dpm) AS o_dpm,
    if(isnan(d_dpm), NULL, d_dpm) AS d_dpm,
    notes
FROM base_ratings
WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY row_id) = 1
