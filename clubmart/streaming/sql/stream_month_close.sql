-- Counts of closed months from the rows that came in time, and the number of those that did not.
SELECT location_key, first_day_of_month AS first_day,
       count(DISTINCT event_id) FILTER (NOT late) AS booked,
       count(DISTINCT event_id) FILTER (NOT late AND current_status_key = 7) AS attended,
       count(*) FILTER (late) AS late_rows
FROM (SELECT *, a.loaded_at::DATE > last_day_of_month + 10 AS late
      FROM activities a
      JOIN club_events USING (event_key)
      JOIN calendar_days ON date_id = start_time_key)
WHERE event_type_key = 8 AND last_day_of_month + 10 < (SELECT max(loaded_at)::DATE FROM activities)
GROUP BY ALL
