-- Distinct sales with their dates and expiration.
-- uses: sales, dated_agreements, agreement_expiration
SELECT DISTINCT s.segment, s.agreement_id, s.customer_key, s.location_key, s.location_id,
       s.sale_date, a.start_date, a.end_date, x.expires_at, a.renew_type
FROM sales s
JOIN dated_agreements a USING (agreement_key)
JOIN agreement_expiration x USING (agreement_key)
