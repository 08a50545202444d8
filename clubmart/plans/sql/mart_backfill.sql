-- The whole grid with fresh measures.
-- uses: refreshed_rows
SELECT * EXCLUDE (mart_key, created_date, created_by) FROM refreshed_rows WHERE mart_key IS NULL
