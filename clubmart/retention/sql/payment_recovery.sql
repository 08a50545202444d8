-- The first payment or cancellation in the 30 days after each decline.
-- uses: timed_invoices
SELECT d.agreement_id, declined_at, r.responded_at AS resolved_at,
       CASE WHEN r.responded_at IS NULL THEN 'open'
            WHEN r.invoice_type = 'Cancellation' THEN 'cancelled' ELSE 'paid' END AS outcome
FROM (SELECT DISTINCT agreement_id, responded_at AS declined_at FROM timed_invoices
      WHERE invoice_status = 2 AND agreement_id IS NOT NULL AND responded_at IS NOT NULL) d
LEFT JOIN timed_invoices r
  ON r.agreement_id = d.agreement_id AND (r.invoice_type = 'Cancellation' OR r.invoice_status = 1)
 AND r.responded_at > declined_at AND r.responded_at <= declined_at + INTERVAL 720 HOUR
QUALIFY row_number() OVER (PARTITION BY d.agreement_id, declined_at
                           ORDER BY resolved_at, outcome) = 1
