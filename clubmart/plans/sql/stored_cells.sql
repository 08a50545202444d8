-- Every measure of the stored mart as a row of its own.
SELECT mart_key, if(ends_with(mart_column, '_ppv'), 'ppv', 'std') AS segment,
       replace(mart_column, '_ppv', '') AS measure_name,
       location_key, club_number, first_day, measure_value
FROM stored_mart UNPIVOT INCLUDE NULLS (measure_value FOR mart_column IN (
  scheduled, showed, new_not_from_fc, new_from_fc, members_from_fc, renewed, total_agreements,
  scheduled_ppv, showed_ppv, new_not_from_fc_ppv, new_from_fc_ppv, renewed_ppv,
  total_agreements_ppv))
