-- Paying agreements per cohort and month since the first payment.
-- uses: timed_invoices
WITH paid AS (
  SELECT DISTINCT agreement_id, date_trunc('month', responded_at)::DATE AS paid_month
  FROM timed_invoices
  WHERE invoice_status = 1 AND agreement_id IS NOT NULL
    AND responded_at::DATE BETWEEN DATE '2018-01-01' AND DATE '2024-01-31'
), expected AS (
  SELECT agreement_id, min(paid_month) AS cohort_month,
         unnest(range(date_diff('month', min(paid_month), DATE '2024-02-01')))::INT AS months_since
  FROM paid GROUP BY agreement_id
)
SELECT cohort_month, months_since, count(*) AS cohort_size, count(paid_month) AS paying,
       paying / cohort_size AS retention
FROM expected e
LEFT JOIN paid p
  ON p.agreement_id = e.agreement_id AND paid_month = cohort_month + to_months(months_since)
GROUP BY cohort_month, months_since
