-- The whole grid as new mart rows of today's run, without keys.
-- uses: club_month_spine
SELECT *, 0 AS scheduled, 0 AS showed, 0 AS new_not_from_fc, 0 AS new_from_fc,
       0 AS members_from_fc, 0 AS renewed, 0 AS total_agreements,
       0 AS scheduled_ppv, 0 AS showed_ppv, 0 AS new_not_from_fc_ppv, 0 AS new_from_fc_ppv,
       0 AS renewed_ppv, 0 AS total_agreements_ppv,
       TIMESTAMP '2024-02-15' AS created_date, (SELECT max(log_key) FROM load_runs) AS created_by
FROM club_month_spine
