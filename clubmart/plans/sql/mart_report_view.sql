-- The stored mart as report readers see it.
SELECT * EXCLUDE (mart_key, location_key, created_date, created_by) FROM stored_mart
