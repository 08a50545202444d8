-- The last stored row of each club-month, with sums over both segments.
SELECT *, year(first_day)::INT AS year_number,
       coalesce(scheduled, 0)::BIGINT + coalesce(scheduled_ppv, 0) AS all_scheduled,
       coalesce(showed, 0)::BIGINT + coalesce(showed_ppv, 0) AS all_showed,
       coalesce(new_from_fc, 0)::BIGINT + coalesce(new_from_fc_ppv, 0) AS all_from_fc,
       coalesce(total_agreements, 0)::BIGINT + coalesce(total_agreements_ppv, 0) AS all_agreements
FROM stored_mart
WHERE location_key IS NOT NULL AND first_day IS NOT NULL
QUALIFY mart_key = max(mart_key) OVER (PARTITION BY location_key, first_day)
