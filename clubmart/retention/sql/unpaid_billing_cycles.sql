-- Due billing cycles that hold no paid invoice.
-- uses: latest_agreements, timed_invoices
WITH cycles AS (
  SELECT agreement_id, ((calendar_date - start_date) // billing_cycle + 1)::INT AS cycle_number,
         calendar_date AS cycle_start, calendar_date + least(billing_cycle, 9999) - 1 AS cycle_end
  FROM latest_agreements
  JOIN agreement_types USING (agreement_type_key)
  JOIN calendar_days ON calendar_date >= start_date AND calendar_date < expires_on
  WHERE agreement_id IS NOT NULL AND agreement_type = 'Training Contract' AND billing_cycle > 0
    AND start_date_key IN (SELECT date_id FROM calendar_days)
    AND (calendar_date - start_date) % billing_cycle = 0 AND cycle_end < DATE '2024-02-15'
)
SELECT c.*, count(DISTINCT responded_at) AS attempts
FROM cycles c
LEFT JOIN timed_invoices i
  ON i.agreement_id = c.agreement_id AND responded_at::DATE BETWEEN cycle_start AND cycle_end
GROUP BY ALL
HAVING count(*) FILTER (invoice_status = 1) = 0
