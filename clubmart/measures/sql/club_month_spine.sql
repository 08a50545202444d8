-- Reported clubs with each settled month up to their closing.
SELECT DISTINCT c.location_key, c.location_id AS club_number,
       d.first_day_of_month AS first_day, d.last_day_of_month AS last_day
FROM clubs c
JOIN calendar_days d ON d.first_day_of_month <= coalesce(c.close_date, DATE '2024-02-15')
WHERE (c.country = 'CYM' OR c.is_domestic = 1) AND c.brand = 'Main' AND c.is_test_club = 0
  AND d.first_day_of_month >= DATE '2019-01-01' AND d.last_day_of_month <= DATE '2024-02-15' - 10
