-- Plain and strict renewals per segment, club and month.
-- uses: sale_renewal_flags
WITH marked AS (
  SELECT s.*,
         (SELECT p.expires_at FROM sale_renewal_flags p
          WHERE p.customer_key = s.customer_key AND p.sale_number < s.sale_number
            AND p.agreement_id IS DISTINCT FROM s.agreement_id
          ORDER BY p.sale_number DESC LIMIT 1) AS other_expires_at
  FROM sale_renewal_flags s
)
SELECT segment, location_key, date_trunc('month', sale_date)::DATE AS first_day,
       count(DISTINCT agreement_id) AS sold,
       count(DISTINCT agreement_id) FILTER (is_renewal) AS renewed,
       count(DISTINCT agreement_id)
         FILTER (date_diff('month', other_expires_at::DATE, sale_date) <= 2) AS strictly_renewed
FROM marked
GROUP BY ALL
