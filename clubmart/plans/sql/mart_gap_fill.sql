-- The stored mart and the settled months that clubs lack after their first, without the key.
-- uses: club_month_spine, fresh_measures
WITH stored AS (
  SELECT location_key, min(first_day) AS earliest, max(first_day) AS latest
  FROM stored_mart GROUP BY ALL
), months AS (
  SELECT DISTINCT first_day_of_month AS first_day, last_day_of_month AS last_day FROM calendar_days
  WHERE first_day >= DATE '2019-01-01' AND last_day <= DATE '2024-02-15' - 10
), gaps AS (
  SELECT location_key, location_id AS club_number, first_day, last_day
  FROM stored JOIN clubs USING (location_key) JOIN months ON first_day > earliest
  ANTI JOIN stored_mart USING (location_key, first_day)
  WHERE first_day < latest
     OR (location_key, first_day) IN (SELECT (location_key, first_day) FROM club_month_spine)
)
SELECT * EXCLUDE (mart_key) FROM stored_mart
UNION ALL
SELECT gaps.*, coalesce(fresh['scheduled'], 0), coalesce(fresh['showed'], 0),
       coalesce(fresh['new_not_from_fc'], 0) AS apart, coalesce(fresh['new_from_fc'], 0) AS same_day,
       coalesce(fresh['members_from_fc'], 0), coalesce(fresh['renewed'], 0) AS again,
       apart + same_day + again,
       coalesce(fresh['scheduled_ppv'], 0), coalesce(fresh['showed_ppv'], 0),
       coalesce(fresh['new_not_from_fc_ppv'], 0) AS apart_ppv,
       coalesce(fresh['new_from_fc_ppv'], 0) AS same_day_ppv,
       coalesce(fresh['renewed_ppv'], 0) AS again_ppv,
       apart_ppv + same_day_ppv + again_ppv,
       TIMESTAMP '2024-02-15', (SELECT max(log_key) + 1 FROM load_runs)
FROM gaps LEFT JOIN fresh_measures USING (location_key, first_day)
