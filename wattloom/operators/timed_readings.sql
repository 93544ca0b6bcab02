-- All readings with parsed times.
-- uses: stacked_rows
SELECT * EXCLUDE (split) FROM stacked_rows WHERE split = 'train'
