-- Training agreements with their outcome, and the renewal type as the trait to compare with.
-- uses: agreement_payment_dates
SELECT agreement_id, coalesce(cancelled_at::DATE <= calendar_date + 90, false) AS cancelled,
       renew_type AS trait, calendar_date < DATE '2023-01-01' AS is_learned,
       calendar_date BETWEEN DATE '2023-04-01' AND DATE '2023-10-31' AS is_scored
FROM (SELECT * FROM agreements WHERE agreement_id IS NOT NULL
      QUALIFY agreement_key = min(agreement_key) OVER (PARTITION BY agreement_id))
JOIN agreement_types USING (agreement_type_key)
JOIN calendar_days ON date_id = sale_date_key
LEFT JOIN agreement_payment_dates USING (agreement_id)
WHERE agreement_type = 'Training Contract'
