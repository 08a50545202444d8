-- Every counted measure as a row of its own, with the mart column that it belongs in.
-- uses: consultations_scheduled_showed, agreements_from_consultation
-- uses: agreements_not_from_consultation, renewed_agreements
SELECT *, measure_name || if(segment = 'ppv', '_ppv', '') AS mart_column
FROM (
  SELECT * FROM consultations_scheduled_showed
  UNION ALL BY NAME SELECT * FROM agreements_from_consultation
  UNION ALL BY NAME SELECT * FROM agreements_not_from_consultation
  UNION ALL BY NAME SELECT * FROM renewed_agreements
) UNPIVOT (counted FOR measure_name IN (
  scheduled, showed, new_from_fc, members_from_fc, new_not_from_fc, renewed))
