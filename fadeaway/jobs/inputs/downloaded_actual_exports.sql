-- The downloaded actual ratings, as rows of actual_exports.
-- uses: load_actual_files
SELECT 0 AS row_id, player_id, season, 2 AS seasontype, o_actual AS off, d_actual AS def, actual_now AS tot, file_path
FROM load_actual_files
