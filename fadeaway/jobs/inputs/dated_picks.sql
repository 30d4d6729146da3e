-- Draft picks with their year as a number.
SELECT * REPLACE (CASE WHEN regexp_matches(draft_year, '^[0-9]{4}') THEN left(draft_year, 4)::INT END AS draft_year)
FROM draft_picks
