-- uses: download_values
WITH served AS (
    SELECT
        'cached' AS mode, player_id, nullif(player_name, '') AS player_name, nullif(draft_year, '') AS draft_year,
        round_number, round_pick, overall_pick, nullif(team_city, '') AS team_city
    FROM draft_picks
    UNION ALL
    SELECT
        'refreshed', wholes['PERSON_ID'], texts['PLAYER_NAME'], texts['SEASON'],
        try_cast(wholes['ROUND_NUMBER'] AS INT), try_cast(wholes['ROUND_PICK'] AS INT),
        try_cast(wholes['OVERALL_PICK'] AS INT), texts['TEAM_CITY']
    FROM download_values
    WHERE kind = 'draft' AND wholes['PERSON_ID'] IS NOT NULL
)
SELECT
    * REPLACE (coalesce(round_number, 0) AS round_number, coalesce(overall_pick, 999) AS overall_pick),
    if(round_number = 1, 1, 0) AS is_first_round
FROM served
