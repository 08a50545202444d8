-- What all sales so far have earned by the end of each month, and the monthly differences.
-- uses: sales, latest_agreements
WITH stakes AS (
  SELECT DISTINCT agreement_key, customer_key, location_key, first_day AS sale_month,
         (relationship_value * 100)::BIGINT AS cents,
         if(start_date <= expires_on, start_date, sale_date) AS term_start,
         if(start_date <= expires_on, expires_on - start_date + 1, 1) AS days
  FROM sales JOIN latest_agreements USING (agreement_key)
), so_far AS (
  SELECT location_key, first_day_of_month AS first_day, sum(cents) AS all_sold,
         sum(cents * greatest(least(calendar_date - term_start + 1, days), 0) // days) AS all_earned
  FROM stakes JOIN calendar_days ON calendar_date BETWEEN sale_month AND DATE '2024-01-31'
  WHERE calendar_date = last_day_of_month
  GROUP BY ALL
)
SELECT location_key, first_day,
       ((all_sold - lag(all_sold, 1, 0) OVER club)::BIGINT * 0.01)::DECIMAL(22, 2) AS sold,
       ((all_earned - lag(all_earned, 1, 0) OVER club)::BIGINT * 0.01)::DECIMAL(22, 2) AS earned,
       ((all_sold - all_earned)::BIGINT * 0.01)::DECIMAL(22, 2) AS deferred
FROM so_far
WINDOW club AS (PARTITION BY location_key ORDER BY first_day)
