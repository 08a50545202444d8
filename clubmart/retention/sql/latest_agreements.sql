-- The agreement rows that no larger key amends, with their start and day of expiration.
-- uses: dated_agreements, agreement_expiration
SELECT a.*, x.expires_at::DATE AS expires_on
FROM dated_agreements a JOIN agreement_expiration x USING (agreement_key)
WHERE NOT EXISTS (
  SELECT 1 FROM agreements later
  WHERE later.agreement_id = a.agreement_id AND later.agreement_key > a.agreement_key)
