-- Members booked, attending and buying within 30 days.
-- uses: visits, sales
SELECT v.segment, v.location_key, v.first_day, count(DISTINCT v.customer_key) AS booked,
       count(DISTINCT v.customer_key) FILTER (came) AS attended,
       count(DISTINCT s.customer_key) FILTER (came) AS bought,
       attended / booked AS show_rate, bought / nullif(attended, 0) AS close_rate
FROM visits v
LEFT JOIN sales s
  ON s.customer_key = v.customer_key AND s.sale_date BETWEEN visit_date AND visit_date + 30
WHERE v.deleted_at IS NULL AND visit_date <= DATE '2024-02-15'
GROUP BY v.segment, v.location_key, v.first_day
