-- Sold and cancelled agreements per club under both ways of comparing text.
-- uses: member_segments
WITH loose_sales AS (
  SELECT r.location_key, a.agreement_id,
         c.country IN ('USA', 'CAN') AND t.agreement_type = 'Training Contract'
           AND s.agreement_type = 'Training Contract' AS is_exact
  FROM relationships r
  JOIN member_segments USING (customer_key)
  JOIN clubs c USING (location_key)
  JOIN agreements a USING (agreement_key)
  JOIN agreement_types t USING (agreement_type_key)
  JOIN agreement_statuses s ON s.agreement_status_key = a.current_status_key
  JOIN calendar_days d ON d.date_id = a.sale_date_key
  WHERE r.relationship_value > 0 AND d.calendar_date <= DATE '2024-02-15'
    AND regexp_full_match(c.country || t.agreement_type || s.agreement_type, '[[:ascii:]]*')
    AND regexp_full_match(c.country, '(?i)(usa|can) *')
    AND regexp_full_match(t.agreement_type, '(?i)training contract *')
    AND regexp_full_match(s.agreement_type, '(?i)training contract *')
), loose_cancellations AS (
  SELECT agreement_id, invoice_type FROM invoice_details
  WHERE regexp_full_match(invoice_type, '(?i)cancellation *')
)
SELECT location_key, count(DISTINCT agreement_id) FILTER (is_exact) AS exact_sold,
       count(DISTINCT agreement_id) AS loose_sold,
       count(DISTINCT agreement_id) FILTER (is_exact AND invoice_type = 'Cancellation')
         AS exact_cancelled,
       count(DISTINCT agreement_id) FILTER (invoice_type IS NOT NULL) AS loose_cancelled
FROM loose_sales LEFT JOIN loose_cancellations USING (agreement_id)
GROUP BY ALL
