-- Runs of misses, read off each member's bookings spelled as a word.
WITH bookings AS (
  SELECT customer_key, calendar_date, event_key,
         if(count(*) FILTER (current_status_key = 7) > 0, '.', 'x') AS mark
  FROM activities
  JOIN club_events USING (event_key)
  JOIN calendar_days ON date_id = start_time_key
  WHERE customer_key IS NOT NULL AND event_type_key = 8 AND deleted_at IS NULL
    AND calendar_date <= DATE '2024-02-15'
  GROUP BY ALL
), runs AS (
  SELECT customer_key, count(*) AS bookings, count(*) FILTER (mark = 'x') AS missed,
         string_split(string_agg(mark, '' ORDER BY calendar_date, event_key), '.') AS streaks
  FROM bookings GROUP BY ALL
)
SELECT customer_key, bookings, missed, length(list_max(streaks)) AS longest_streak,
       length(streaks[-1]) AS current_streak
FROM runs
WHERE missed > 0
