-- The latest attended consultation in the 30 days up to each sale.
-- uses: visits, sales
SELECT s.customer_key, s.agreement_id, s.sale_date, v.event_key, v.location_key,
       (s.sale_date - visit_date)::INT AS days_to_sale
FROM sales s
LEFT JOIN visits v
  ON v.customer_key = s.customer_key AND came AND v.deleted_at IS NULL
 AND visit_date BETWEEN s.sale_date - 30 AND s.sale_date
WHERE s.agreement_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.customer_key, s.agreement_id, s.sale_date
                           ORDER BY visit_date DESC, v.event_key DESC) = 1
