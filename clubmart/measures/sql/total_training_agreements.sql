-- The three agreement measures and their sum.
-- uses: agreements_from_consultation, agreements_not_from_consultation, renewed_agreements
SELECT *, new_from_fc + new_not_from_fc + renewed AS total_agreements
FROM (
  SELECT segment, location_key, first_day, coalesce(new_from_fc, 0) AS new_from_fc,
         coalesce(new_not_from_fc, 0) AS new_not_from_fc, coalesce(renewed, 0) AS renewed
  FROM agreements_from_consultation
  FULL JOIN agreements_not_from_consultation USING (segment, location_key, first_day)
  FULL JOIN renewed_agreements USING (segment, location_key, first_day)
)
