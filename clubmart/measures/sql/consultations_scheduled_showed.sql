-- Live consultations and those attended, per segment, club and month.
-- uses: visits
SELECT segment, location_key, first_day,
       count(DISTINCT event_id) FILTER (live) AS scheduled,
       count(DISTINCT event_id) FILTER (live AND came) AS showed
FROM visits
WHERE first_day >= DATE '2019-01-01'
GROUP BY ALL
