-- Attended consultations with the agreements sold on their day.
-- uses: visits, sales
SELECT DISTINCT v.event_key, customer_key, s.agreement_id, v.location_key, s.sale_date
FROM visits v JOIN sales s USING (customer_key, location_id)
WHERE came AND live AND v.start_time_key = s.sale_date_key
