-- Each member's agreements, and whether another one followed in time.
-- uses: training_sales
WITH held AS (
  SELECT customer_key, segment, agreement_id, min(sale_date) AS sale_date,
         max(expires_at) AS expires_at, min(location_key) AS location_key
  FROM training_sales WHERE agreement_id IS NOT NULL GROUP BY ALL
)
SELECT *, EXISTS (SELECT 1 FROM held n
                  WHERE n.customer_key = h.customer_key AND n.sale_date > h.sale_date
                    AND n.sale_date <= last_day(h.expires_at + INTERVAL 2 MONTH)) AS is_followed
FROM held h
