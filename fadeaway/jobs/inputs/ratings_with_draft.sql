-- uses: dated_picks
SELECT
    r.row_id, p.row_id AS pick_row_id, r.player_id, r.season,
    coalesce(p.overall_pick, 999) AS overall_pick,
    coalesce(p.round_number, 0) AS round_number,
    if(p.round_number = 1, 1, 0) AS is_first_round,
    p.draft_year,
    r.season - p.draft_year AS years_in_league
FROM base_ratings r
LEFT JOIN dated_picks p USING (player_id)
