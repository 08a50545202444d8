-- Consultation counts, redone where a visit arrived this month.
-- uses: visits
WITH recounted AS (
  SELECT location_key, first_day, true AS hit,
         count(DISTINCT event_id) FILTER (live AND segment = 'std') AS scheduled,
         count(DISTINCT event_id) FILTER (live AND segment = 'std' AND came) AS showed,
         count(DISTINCT event_id) FILTER (live AND segment = 'ppv') AS scheduled_ppv,
         count(DISTINCT event_id) FILTER (live AND segment = 'ppv' AND came) AS showed_ppv
  FROM visits
  GROUP BY location_key, first_day
  HAVING max(loaded_at) >= TIMESTAMP '2024-02-01'
)
SELECT mart_key, location_key, first_day, hit IS NOT NULL AS touched,
       coalesce(r.scheduled, m.scheduled)::INT AS scheduled,
       coalesce(r.showed, m.showed)::INT AS showed,
       coalesce(r.scheduled_ppv, m.scheduled_ppv)::INT AS scheduled_ppv,
       coalesce(r.showed_ppv, m.showed_ppv)::INT AS showed_ppv
FROM stored_mart m LEFT JOIN recounted r USING (location_key, first_day)
