-- The stored mart with a blank settled month, without the surrogate key.
-- uses: blank_mart
SELECT * EXCLUDE (mart_key) FROM stored_mart WHERE first_day IS DISTINCT FROM DATE '2024-01-01'
UNION ALL
SELECT * FROM blank_mart WHERE first_day = DATE '2024-01-01'
