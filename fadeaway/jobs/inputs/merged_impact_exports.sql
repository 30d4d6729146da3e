-- impact_exports with each downloaded key's rows replaced by its winning line.
-- uses: downloaded_impact_exports
FROM impact_exports ANTI JOIN downloaded_impact_exports USING (player_id, season)
UNION ALL BY NAME
FROM downloaded_impact_exports
