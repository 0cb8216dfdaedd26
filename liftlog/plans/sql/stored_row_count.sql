-- Rows of the stored table.
SELECT count(*) AS rows FROM stored_sets
