-- The stream ends where the batch query does.
-- uses: agreement_payment_dates
SELECT * FROM agreement_payment_dates
