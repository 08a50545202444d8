-- Members without a sale since their latest recent consultation.
-- uses: visits, sales
WITH latest AS (
  SELECT * FROM visits
  WHERE came AND deleted_at IS NULL AND DATE '2024-02-15' - visit_date BETWEEN 0 AND 90
  QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY visit_date DESC, event_key DESC) = 1
)
SELECT customer_key, segment, event_key, location_key, visit_date AS consulted_on,
       (DATE '2024-02-15' - visit_date)::INT AS days_waiting,
       customer_key IN (SELECT customer_key FROM sales) AS bought_before
FROM latest v
WHERE NOT EXISTS (
  SELECT 1 FROM sales s WHERE s.customer_key = v.customer_key AND s.sale_date >= v.visit_date)
