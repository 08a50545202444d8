-- The mart after today's load, without its surrogate key.
-- uses: refreshed_rows, load_outcome
SELECT * EXCLUDE (mart_key) FROM refreshed_rows
WHERE (mart_key IS NULL) = (first_day IS NOT DISTINCT FROM DATE '2024-01-01')
  AND NOT (SELECT failed FROM load_outcome)
UNION ALL
SELECT * EXCLUDE (mart_key) FROM stored_mart WHERE (SELECT failed FROM load_outcome)
