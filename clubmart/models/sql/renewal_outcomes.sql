-- Holdings with their outcome, and cancellation as the trait to compare with.
-- uses: holdings, agreement_payment_dates
SELECT customer_key, agreement_id, is_followed AS followed, cancelled_at IS NOT NULL AS trait,
       expires_at < TIMESTAMP '2023-01-01' AS is_learned,
       expires_at::DATE BETWEEN DATE '2023-04-01' AND DATE '2023-11-30' AS is_scored
FROM holdings LEFT JOIN agreement_payment_dates USING (agreement_id)
WHERE expires_at IS NOT NULL
