-- The latest settled month on each calendar day.
SELECT d.calendar_date AS run_date, max(m.first_day) AS first_day, max(m.last_day) AS last_day
FROM calendar_days d
LEFT JOIN (SELECT DISTINCT first_day_of_month AS first_day, last_day_of_month AS last_day
           FROM calendar_days WHERE first_day_of_month >= DATE '2019-01-01') m
  ON m.last_day <= d.calendar_date - 10
GROUP BY d.calendar_date
