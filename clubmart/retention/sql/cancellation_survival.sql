-- Kaplan-Meier estimates per renewal type.
-- uses: agreement_payment_dates
WITH aged AS (
  SELECT renew_type, coalesce(cancelled_at::DATE <= DATE '2024-02-15', false) AS is_cancelled,
         greatest(if(is_cancelled, cancelled_at::DATE, DATE '2024-02-15') - calendar_date, 0)::INT
           AS age_days
  FROM (SELECT * FROM agreements WHERE agreement_id IS NOT NULL
        QUALIFY agreement_key = max(agreement_key) OVER (PARTITION BY agreement_id))
  JOIN agreement_types USING (agreement_type_key)
  JOIN calendar_days ON date_id = start_date_key
  LEFT JOIN agreement_payment_dates USING (agreement_id)
  WHERE agreement_type = 'Training Contract' AND calendar_date <= DATE '2024-02-15'
), steps AS (
  SELECT renew_type, age_days,
         (SELECT count(*) FROM aged o
          WHERE o.renew_type IS NOT DISTINCT FROM a.renew_type AND o.age_days >= a.age_days)
           AS at_risk,
         count(*) AS cancelled
  FROM aged a WHERE is_cancelled GROUP BY renew_type, age_days
)
SELECT *, product(1 - cancelled / at_risk) OVER (PARTITION BY renew_type ORDER BY age_days)
            AS survival
FROM steps
