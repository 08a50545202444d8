-- The stream ends where the batch query does.
-- uses: renewed_agreements
SELECT * FROM renewed_agreements
