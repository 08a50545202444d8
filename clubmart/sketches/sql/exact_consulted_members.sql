-- The exact number of members who attended a consultation, at four levels.
SELECT ['country_month', 'country', 'month', 'all'][grouping(country, first_day_of_month) + 1]
         AS rollup_level,
       country, first_day_of_month AS first_day, count(DISTINCT customer_key) AS members
FROM activities
JOIN club_events USING (event_key)
JOIN clubs USING (location_key)
JOIN calendar_days ON date_id = start_time_key
WHERE current_status_key = 7 AND event_type_key = 8 AND deleted_at IS NULL
GROUP BY CUBE (country, first_day_of_month)
HAVING members > 0
