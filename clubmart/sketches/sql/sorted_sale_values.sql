-- All sale values per country, segment and year, in ascending order.
-- uses: sales
SELECT country, segment, year(sale_date) AS year_number,
       list(relationship_value ORDER BY relationship_value) AS sale_values
FROM (SELECT DISTINCT * FROM sales)
GROUP BY ALL
