-- Attended consultations with their outcome, and the member's type as the trait to compare with.
-- uses: member_segments, sales
SELECT DISTINCT event_key, a.customer_key,
       EXISTS (SELECT 1 FROM sales s WHERE s.customer_key = a.customer_key
                 AND s.sale_date BETWEEN calendar_date AND calendar_date + 30) AS bought,
       current_type_key AS trait, calendar_date < DATE '2023-06-01' AS is_learned,
       calendar_date BETWEEN DATE '2023-07-01' AND DATE '2023-12-31' AS is_scored
FROM activities a
JOIN member_segments USING (customer_key)
JOIN club_events USING (event_key)
JOIN calendar_days ON date_id = start_time_key
WHERE event_type_key = 8 AND current_status_key = 7
