-- Distinct invoice rows with their deliveries and outcome.
-- uses: timed_invoices
SELECT agreement_id, invoice_type, invoice_status, response_time, responded_at,
       count(*) AS deliveries, min(loaded_at) AS first_loaded_at,
       CASE WHEN agreement_id IS NULL THEN 'no_agreement'
            WHEN response_time IS NOT NULL AND responded_at IS NULL THEN 'bad_time'
            ELSE 'landed' END AS outcome
FROM timed_invoices
GROUP BY ALL
