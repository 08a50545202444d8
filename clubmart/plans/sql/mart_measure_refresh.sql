-- The stored rows with fresh measures.
-- uses: refreshed_rows
SELECT * EXCLUDE (club_number, last_day, created_date, created_by)
FROM refreshed_rows
WHERE mart_key IS NOT NULL
