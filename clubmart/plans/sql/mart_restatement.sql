-- Stored measures that differ from the counted ones.
-- uses: stored_cells, fresh_cells
SELECT mart_key, segment, measure_name, location_key, first_day, measure_value AS stored_value,
       coalesce(counted, 0)::INT AS fresh_value, counted IS NULL AS unmatched
FROM stored_cells LEFT JOIN fresh_cells USING (segment, measure_name, location_key, first_day)
WHERE location_key IS NOT NULL AND first_day IS NOT NULL AND measure_name <> 'total_agreements'
  AND stored_value IS DISTINCT FROM fresh_value
