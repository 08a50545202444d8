-- Bookings with their outcome, and the one trait that a model has to do at least as well as.
SELECT event_key, customer_key, count(*) FILTER (current_status_key = 7) > 0 AS showed,
       current_type_key AS trait, calendar_date < DATE '2023-07-01' AS is_learned,
       calendar_date BETWEEN DATE '2023-07-01' AND DATE '2024-01-31' AS is_scored
FROM activities
JOIN club_members USING (customer_key)
JOIN club_events USING (event_key)
JOIN calendar_days ON date_id = start_time_key
WHERE event_type_key = 8
GROUP BY ALL
