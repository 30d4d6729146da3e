-- The downloaded picks as rows of draft_picks, the newest download first.
-- uses: download_values
SELECT
    row_number() OVER (ORDER BY file_path DESC, line_id) AS row_id,
    wholes['PERSON_ID'] AS player_id,
    texts['SEASON'] AS draft_year,
    try_cast(wholes['ROUND_NUMBER'] AS INT) AS round_number,
    try_cast(wholes['OVERALL_PICK'] AS INT) AS overall_pick
FROM download_values
WHERE kind = 'draft' AND wholes['PERSON_ID'] IS NOT NULL
