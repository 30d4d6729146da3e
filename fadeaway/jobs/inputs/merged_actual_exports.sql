-- actual_exports with each downloaded key's rows replaced by its winning line.
-- uses: downloaded_actual_exports
FROM actual_exports ANTI JOIN downloaded_actual_exports USING (player_id, season)
UNION ALL BY NAME
FROM downloaded_actual_exports
