-- Stored rows, and blank ones (those without a mart_key), after taking the fresh measures.
-- uses: blank_mart, fresh_measures
SELECT * REPLACE (
  new_from_fc + new_not_from_fc + renewed AS total_agreements,
  new_from_fc_ppv + new_not_from_fc_ppv + renewed_ppv AS total_agreements_ppv)
FROM (
  SELECT m.* REPLACE (
    coalesce(fresh['scheduled'], scheduled) AS scheduled,
    coalesce(fresh['showed'], showed) AS showed,
    coalesce(fresh['new_not_from_fc'], new_not_from_fc) AS new_not_from_fc,
    coalesce(fresh['new_from_fc'], new_from_fc) AS new_from_fc,
    coalesce(fresh['members_from_fc'], members_from_fc) AS members_from_fc,
    coalesce(fresh['renewed'], renewed) AS renewed,
    coalesce(fresh['scheduled_ppv'], scheduled_ppv) AS scheduled_ppv,
    coalesce(fresh['showed_ppv'], showed_ppv) AS showed_ppv,
    coalesce(fresh['new_not_from_fc_ppv'], new_not_from_fc_ppv) AS new_not_from_fc_ppv,
    coalesce(fresh['new_from_fc_ppv'], new_from_fc_ppv) AS new_from_fc_ppv,
    coalesce(fresh['renewed_ppv'], renewed_ppv) AS renewed_ppv)
  FROM (SELECT * FROM stored_mart UNION ALL BY NAME SELECT * FROM blank_mart) m
  LEFT JOIN fresh_measures f ON f.location_key = m.location_key AND f.first_day = m.first_day
)
