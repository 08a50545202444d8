-- Totals and rates at four levels.
-- uses: club_months
SELECT *, showed / nullif(scheduled, 0) AS show_rate, new_from_fc / nullif(showed, 0) AS close_rate
FROM (
  SELECT CASE grouping(year_number, country, location_key)
           WHEN 0 THEN 'club' WHEN 1 THEN 'country' WHEN 3 THEN 'year' ELSE 'all'
         END AS rollup_level,
         year_number, country, location_key,
         sum(all_scheduled)::BIGINT AS scheduled, sum(all_showed)::BIGINT AS showed,
         sum(all_from_fc)::BIGINT AS new_from_fc, sum(all_agreements)::BIGINT AS total_agreements
  FROM club_months LEFT JOIN clubs USING (location_key)
  GROUP BY ROLLUP (year_number, country, location_key)
  HAVING count(*) > 0
)
