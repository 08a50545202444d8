-- Sales on the day and under the club number of a visit.
-- uses: visits, sales
SELECT v.segment, v.location_key, s.first_day,
       count(DISTINCT (customer_key, s.agreement_id)) FILTER (came AND live) AS new_from_fc,
       count(DISTINCT customer_key) FILTER (came AND live) AS members_from_fc
FROM visits v JOIN sales s USING (customer_key, location_id)
WHERE v.start_time_key = s.sale_date_key
GROUP BY ALL
