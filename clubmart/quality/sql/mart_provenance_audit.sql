-- Stored rows per month, by the run and the time that inserted them.
SELECT first_day,
       CASE WHEN log_key IS NULL THEN 'unknown_run'
            WHEN load_status IS DISTINCT FROM 'Completed' THEN 'unfinished_run'
            WHEN first_day IS NULL OR created_date IS NULL THEN 'undated'
            WHEN created_date::DATE < last_day(first_day) + 10 THEN 'too_early'
            WHEN created_date::DATE >= last_day(first_day + INTERVAL 1 MONTH) + 10 THEN 'backfilled'
            ELSE 'on_time' END AS finding,
       count(*) AS mart_rows, min(mart_key) AS first_mart_key
FROM stored_mart LEFT JOIN load_runs ON log_key = created_by
GROUP BY ALL
