-- uses: season_box_stats
SELECT * FROM season_box_stats
