-- uses: kept_base_ratings, base_rating_history, base_rating_labels, season_box_stats, dated_picks
SELECT
    r.player_id, r.season, r.player_name, h.team_name, r.age, r.dpm, r.o_dpm, r.d_dpm, r.notes,
    coalesce(p.overall_pick, 999) AS overall_pick,
    coalesce(p.round_number, 0) AS round_number,
    if(p.round_number = 1, 1, 0) AS is_first_round,
    p.draft_year,
    r.season - p.draft_year AS years_in_league,
    b.* EXCLUDE (player_id, season),
    h.* EXCLUDE (player_id, season, team_name, dpm),
    l.* EXCLUDE (player_id, season)
FROM kept_base_ratings r
JOIN base_rating_history h USING (player_id, season)
JOIN base_rating_labels l USING (player_id, season)
JOIN season_box_stats b USING (player_id, season)
LEFT JOIN (
    SELECT * FROM dated_picks
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY draft_year DESC NULLS LAST, row_id) = 1
) p USING (player_id)
WHERE r.season >= 2000 AND b.pts_36 IS NOT NULL
