-- uses: impact_ratings, stream_impact_downloads
SELECT
    m.* EXCLUDE (file_path),
    CASE
        WHEN m.file_path IS NULL THEN 'kept'
        WHEN s.player_id IS NULL THEN 'inserted'
        WHEN [m.o_impact, m.d_impact, m.impact, m.p_usg] IS DISTINCT FROM [s.o_impact, s.d_impact, s.impact, s.p_usg]
            THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM stream_impact_downloads m
LEFT JOIN impact_ratings s USING (player_id, season)
