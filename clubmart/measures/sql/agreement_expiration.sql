-- When each agreement version runs out.
-- uses: dated_agreements, agreement_payment_dates
WITH ruled AS (
  SELECT agreement_key, agreement_id,
         CASE WHEN cancelled_at IS NOT NULL THEN 'cancelled' WHEN renew_type = 0 THEN 'fixed'
              WHEN renew_type = 1 THEN 'renewing' WHEN renew_type = 2 THEN 'billed'
              ELSE 'unknown' END AS basis,
         CASE basis WHEN 'cancelled' THEN cancelled_at
                    WHEN 'billed' THEN coalesce(last_paid_at, end_date) ELSE end_date END AS anchor,
         CASE basis WHEN 'renewing' THEN renewal_cycle WHEN 'billed' THEN billing_cycle
                    WHEN 'unknown' THEN NULL ELSE 0 END AS extra_days,
         epoch_ms(anchor) // 1000 + extra_days::BIGINT * 86400 AS expiry_second
  FROM dated_agreements LEFT JOIN agreement_payment_dates USING (agreement_id)
)
SELECT agreement_key, agreement_id, basis,
       CASE WHEN expiry_second BETWEEN epoch(TIMESTAMP '0001-01-01')
                                   AND epoch(TIMESTAMP '9999-12-31 23:59:59')
            THEN make_timestamp(expiry_second * 1000000) END AS expires_at
FROM ruled
