-- The ten best closing clubs per year and country.
-- uses: club_months
SELECT year_number, country,
       (row_number() OVER (PARTITION BY year_number, country
                           ORDER BY new_from_fc / showed DESC, showed DESC, location_key))::INT
         AS place,
       location_key, showed, new_from_fc, new_from_fc / showed AS close_rate
FROM (SELECT year_number, country, location_key, sum(all_showed)::BIGINT AS showed,
             sum(all_from_fc)::BIGINT AS new_from_fc
      FROM club_months LEFT JOIN clubs USING (location_key)
      GROUP BY ALL)
WHERE showed >= 10
QUALIFY place <= 10
