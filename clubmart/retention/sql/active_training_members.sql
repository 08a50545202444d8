-- Members and agreements that are active at each month's end.
-- uses: training_sales
SELECT segment, location_key, calendar_date AS last_day,
       count(DISTINCT customer_key) AS active_members,
       count(DISTINCT agreement_id) AS active_agreements
FROM training_sales JOIN calendar_days ON calendar_date BETWEEN start_date AND expires_at::DATE
WHERE calendar_date = last_day_of_month
  AND calendar_date BETWEEN DATE '2019-01-01' AND DATE '2024-01-31'
GROUP BY ALL
