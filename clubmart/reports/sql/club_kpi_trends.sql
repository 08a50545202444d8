-- Each club-month against its earlier months.
-- uses: club_months
WITH pairs AS (
  SELECT location_key, a.first_day, a.all_agreements AS agreements, b.all_agreements AS earlier,
         date_diff('month', b.first_day, a.first_day) AS age
  FROM club_months a JOIN club_months b USING (location_key)
  WHERE age >= 0
)
SELECT location_key, first_day, agreements,
       max(earlier) FILTER (age = 1) AS prior_month, max(earlier) FILTER (age = 12) AS prior_year,
       (sum(earlier) FILTER (age < 12))::BIGINT AS trailing_12,
       (sum(earlier) FILTER (age < month(first_day)))::BIGINT AS year_to_date,
       (agreements - prior_year) / nullif(prior_year, 0) AS yearly_growth
FROM pairs
GROUP BY location_key, first_day, agreements
