-- The stored mart with December 2023 built anew, without the surrogate key.
-- uses: mart_backfill
SELECT * EXCLUDE (mart_key), false AS rewritten
FROM stored_mart WHERE first_day IS DISTINCT FROM DATE '2023-12-01'
UNION ALL
SELECT *, TIMESTAMP '2024-02-15', (SELECT max(log_key) + 1 FROM load_runs), true
FROM mart_backfill WHERE first_day = DATE '2023-12-01'
