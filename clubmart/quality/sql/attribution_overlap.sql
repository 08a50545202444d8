-- The measures that count each member's agreement.
-- uses: sale_renewal_flags, consultation_attendance
SELECT *, from_fc::INT + not_from_fc::INT + is_renewal::INT AS times_counted
FROM (
  SELECT s.customer_key, s.agreement_id,
         count(*) FILTER (v.start_time_key = strftime(s.sale_date, '%Y%m%d')::BIGINT
                          AND v.current_status_key = 7
                          AND v.deleted_on >= last_day(s.sale_date)) > 0 AS from_fc,
         count(*) FILTER (v.start_time_key <> strftime(s.sale_date, '%Y%m%d')::BIGINT) > 0
           AS not_from_fc,
         bool_or(s.is_renewal) AS is_renewal
  FROM sale_renewal_flags s
  JOIN clubs c USING (location_key)
  LEFT JOIN consultation_attendance v
    ON v.customer_key = s.customer_key AND v.location_id = c.location_id
  WHERE s.agreement_id IS NOT NULL
  GROUP BY ALL
)
