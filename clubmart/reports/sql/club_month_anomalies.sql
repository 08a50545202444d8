-- Club-months more than four median deviations from the club's median.
-- uses: club_months
WITH levels AS (
  SELECT location_key, median(scheduled::DOUBLE) AS usual
  FROM club_months GROUP BY ALL HAVING count(scheduled) >= 12
), spreads AS (
  SELECT location_key, usual, greatest(median(abs(scheduled - usual)), 1) AS spread
  FROM club_months JOIN levels USING (location_key) GROUP BY ALL
)
SELECT location_key, first_day, scheduled, usual, spread, (scheduled - usual) / spread AS score
FROM club_months JOIN spreads USING (location_key)
WHERE abs(score) > 4
