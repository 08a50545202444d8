-- Renewals per segment, club and month.
-- uses: sale_renewal_flags
SELECT segment, location_key, date_trunc('month', sale_date)::DATE AS first_day,
       count(DISTINCT agreement_id) AS renewed
FROM sale_renewal_flags
WHERE is_renewal
GROUP BY ALL
