-- First cancellation and last payment per agreement.
-- uses: timed_invoices
SELECT agreement_id,
       min(responded_at) FILTER (invoice_type = 'Cancellation') AS cancelled_at,
       max(responded_at) FILTER (invoice_status = 1) AS last_paid_at
FROM timed_invoices
WHERE agreement_id IS NOT NULL AND (invoice_type = 'Cancellation' OR invoice_status = 1)
GROUP BY ALL
