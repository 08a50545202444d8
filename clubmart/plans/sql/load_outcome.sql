-- One row that says whether an impossible start or end key of a sale stops the load.
-- uses: sales, dated_agreements
SELECT count(*) > 0 AS failed
FROM sales JOIN dated_agreements USING (agreement_key)
WHERE (start_date_key IS NOT NULL AND start_date IS NULL)
   OR (end_date_key IS NOT NULL AND end_date IS NULL)
