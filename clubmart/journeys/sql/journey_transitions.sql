-- How often each event type is followed by each other one, by a purchase, or by nothing.
-- uses: member_segments, sales
WITH steps AS (
  SELECT DISTINCT customer_key, calendar_date, event_key, event_type_key, first_sale
  FROM activities
  JOIN member_segments USING (customer_key)
  JOIN club_events USING (event_key)
  JOIN calendar_days ON date_id = start_time_key
  LEFT JOIN (SELECT customer_key, min(sale_date) AS first_sale FROM sales GROUP BY ALL)
    USING (customer_key)
  WHERE current_status_key = 7 AND event_type_key IS NOT NULL
    AND calendar_date <= coalesce(first_sale, DATE '2024-02-15')
)
SELECT event_type_key, successor, count(*) AS steps
FROM (SELECT event_type_key,
             lead(event_type_key::VARCHAR, 1, if(first_sale IS NULL, 'stop', 'buy'))
               OVER (PARTITION BY customer_key ORDER BY calendar_date, event_key) AS successor
      FROM steps)
GROUP BY ALL
