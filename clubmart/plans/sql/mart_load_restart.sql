-- Control totals of the stored mart, and twice of the loaded one.
-- uses: monthly_mart_load
SELECT attempt, first_day, count(*) AS mart_rows,
       coalesce(sum(scheduled), 0)::BIGINT AS scheduled,
       coalesce(sum(scheduled_ppv), 0)::BIGINT AS scheduled_ppv,
       coalesce(sum(total_agreements), 0)::BIGINT AS total_agreements,
       coalesce(sum(total_agreements_ppv), 0)::BIGINT AS total_agreements_ppv
FROM (SELECT 1 AS attempt, * FROM stored_mart
      UNION ALL BY NAME SELECT unnest([2, 3]) AS attempt, * FROM monthly_mart_load)
GROUP BY attempt, first_day
