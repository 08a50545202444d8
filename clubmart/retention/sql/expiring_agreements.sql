-- Members whose last agreement is about to end or is in its grace period.
-- uses: training_sales
SELECT customer_key, segment, agreement_id, location_key, expires_at::DATE AS expires_on,
       last_day(expires_at + INTERVAL 2 MONTH) AS renew_by,
       (expires_on - DATE '2024-02-15')::INT AS days_left
FROM (SELECT * FROM training_sales WHERE expires_at IS NOT NULL
      QUALIFY row_number() OVER (
        PARTITION BY customer_key
        ORDER BY expires_at DESC, agreement_id DESC NULLS LAST, location_key DESC) = 1)
WHERE days_left <= 30 AND renew_by >= DATE '2024-02-15'
