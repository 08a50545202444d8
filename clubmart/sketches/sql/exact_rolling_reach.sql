-- The exact number of members at each club over twelve months.
WITH seen AS (
  SELECT DISTINCT location_key, first_day_of_month AS first_day, customer_key
  FROM activities JOIN club_events USING (event_key) JOIN calendar_days ON date_id = start_time_key
  WHERE current_status_key = 7 AND customer_key IS NOT NULL
)
SELECT location_key, m.first_day, count(DISTINCT customer_key) AS members_12m
FROM (SELECT DISTINCT location_key, first_day FROM seen) m JOIN seen s USING (location_key)
WHERE date_diff('month', s.first_day, m.first_day) BETWEEN 0 AND 11
GROUP BY ALL
