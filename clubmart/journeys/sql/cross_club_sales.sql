-- Same-day sales at another club record.
-- uses: visits, sales
SELECT v.location_key AS consulting_club, s.location_key AS selling_club,
       count(DISTINCT (customer_key, s.agreement_id)) AS agreements,
       coalesce(v.location_id = s.location_id, false) AS same_number
FROM visits v JOIN sales s USING (customer_key)
WHERE came AND v.start_time_key = s.sale_date_key AND v.location_key <> s.location_key
GROUP BY ALL
