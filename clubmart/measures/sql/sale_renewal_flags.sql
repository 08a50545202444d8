-- Each member's sales in order, with the expiration of the one before.
-- uses: training_sales
SELECT customer_key, row_number() OVER history AS sale_number, segment, agreement_id, location_key,
       sale_date, start_date, expires_at, lag(expires_at) OVER history AS previous_expires_at,
       coalesce(date_diff('month', previous_expires_at::DATE, sale_date) <= 2, false) AS is_renewal
FROM training_sales
WINDOW history AS (
  PARTITION BY customer_key
  ORDER BY start_date NULLS FIRST, sale_date, agreement_id NULLS FIRST, location_key,
           expires_at NULLS FIRST)
