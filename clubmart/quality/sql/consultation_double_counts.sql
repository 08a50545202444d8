-- Appointments that are live in more than one segment, club or month of the stored mart.
-- uses: visits
SELECT event_id, count(DISTINCT (segment, location_key, first_day)) AS times_counted,
       min(first_day) AS first_month, max(first_day) AS last_month,
       count(DISTINCT location_key) > 1 AS several_clubs,
       count(DISTINCT segment) > 1 AS both_segments
FROM visits SEMI JOIN stored_mart USING (location_key, first_day)
WHERE live AND event_id IS NOT NULL AND first_day >= DATE '2019-01-01'
GROUP BY event_id
HAVING times_counted > 1
