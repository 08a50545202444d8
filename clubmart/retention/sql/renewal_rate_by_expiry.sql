-- Followed holdings per month of expiry.
-- uses: holdings
SELECT segment, location_key, date_trunc('month', expires_at)::DATE AS expiry_month,
       count(*) AS expired, count(*) FILTER (is_followed) AS followed,
       followed / expired AS renewal_rate
FROM holdings
WHERE expires_at::DATE BETWEEN DATE '2019-01-01' AND DATE '2023-11-30'
GROUP BY segment, location_key, expiry_month
