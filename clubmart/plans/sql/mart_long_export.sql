-- The stored mart in long form.
-- uses: stored_cells
SELECT * EXCLUDE (location_key) FROM stored_cells
