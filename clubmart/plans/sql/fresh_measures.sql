-- Per club and month, a map from mart column to its counted value.
-- uses: fresh_cells
SELECT location_key, first_day, map_from_entries(list((mart_column, counted::INT))) AS fresh
FROM fresh_cells
GROUP BY ALL
