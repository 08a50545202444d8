-- Holes in each club's months.
WITH months AS (SELECT DISTINCT location_key, first_day FROM stored_mart)
SELECT location_key, (a.first_day + INTERVAL 1 MONTH)::DATE AS gap_start,
       (min(b.first_day) - INTERVAL 1 MONTH)::DATE AS gap_end,
       (date_diff('month', a.first_day, min(b.first_day)) - 1)::INT AS missing_months
FROM months a JOIN months b USING (location_key)
WHERE b.first_day > a.first_day
GROUP BY location_key, a.first_day
HAVING missing_months > 0
