-- The downloaded impact ratings, as rows of impact_exports.
-- uses: load_impact_files
SELECT *, 0 AS row_id, split_part(file_path, '/', -1) AS file_name FROM load_impact_files
