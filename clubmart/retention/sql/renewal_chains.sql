-- Runs of renewals behind each first purchase.
-- uses: sale_renewal_flags
SELECT customer_key, chain_number, first(agreement_id ORDER BY sale_number) AS first_agreement_id,
       first(location_key ORDER BY sale_number) AS first_location_key, count(*) AS sale_rows,
       count(DISTINCT agreement_id) AS agreements, min(sale_date) AS first_sale_date,
       max(expires_at) AS last_expires_at
FROM (SELECT *, count(*) FILTER (NOT is_renewal)
                  OVER (PARTITION BY customer_key ORDER BY sale_number) AS chain_number
      FROM sale_renewal_flags)
GROUP BY ALL
