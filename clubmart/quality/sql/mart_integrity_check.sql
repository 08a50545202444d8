-- Violations of each integrity rule.
WITH tested AS (
  SELECT mart_key,
         count(*) OVER (PARTITION BY mart_key) > 1 AS repeated_key,
         location_key IS NOT NULL AND location_key NOT IN (SELECT location_key FROM clubs)
           AS unknown_club,
         location_key IS NULL OR first_day IS NULL AS null_grain,
         NOT null_grain AND count(*) OVER (PARTITION BY location_key, first_day) > 1
           AS repeated_grain,
         length(club_number) > 263 AS long_number,
         last_day <> last_day(first_day) AS wrong_last_day,
         showed > scheduled OR showed_ppv > scheduled_ppv AS showed_above_scheduled,
         total_agreements::BIGINT - new_from_fc - new_not_from_fc - renewed <> 0
           OR total_agreements_ppv::BIGINT - new_from_fc_ppv - new_not_from_fc_ppv
              - renewed_ppv <> 0 AS wrong_total
  FROM stored_mart
  UNION ALL BY NAME SELECT NULL AS mart_key
)
SELECT rule_name, count(*) FILTER (broken) AS violations,
       min(mart_key) FILTER (broken) AS first_mart_key
FROM tested UNPIVOT INCLUDE NULLS (broken FOR rule_name IN (COLUMNS(* EXCLUDE (mart_key))))
GROUP BY ALL
