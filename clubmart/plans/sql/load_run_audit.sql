-- The run log after today's load, without the clock time and the messages.
-- uses: monthly_mart_load, load_outcome
SELECT * EXCLUDE (end_time, error_message) FROM load_runs
WHERE log_key < (SELECT max(log_key) FROM load_runs)
UNION ALL
SELECT log_key, start_time, 0, (SELECT count(*)::INT FROM monthly_mart_load), 0,
       (SELECT if(failed, 'Procedure Failed', 'Completed') FROM load_outcome)
FROM load_runs
WHERE log_key = (SELECT max(log_key) FROM load_runs)
