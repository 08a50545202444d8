-- Relationships that count as training sales, repeats included.
-- uses: member_segments
SELECT m.segment, r.customer_key, r.location_key, c.location_id, c.country, r.relationship_value,
       a.agreement_key, a.agreement_id, a.sale_date_key,
       d.calendar_date AS sale_date, d.first_day_of_month AS first_day
FROM relationships r
JOIN member_segments m USING (customer_key)
JOIN clubs c USING (location_key)
JOIN agreements a USING (agreement_key)
JOIN calendar_days d ON d.date_id = a.sale_date_key
WHERE r.relationship_value > 0 AND c.country IN ('USA', 'CAN')
  AND d.calendar_date <= DATE '2024-02-15'
  AND a.agreement_type_key IN (
    SELECT agreement_type_key FROM agreement_types WHERE agreement_type = 'Training Contract')
  AND a.current_status_key IN (
    SELECT agreement_status_key FROM agreement_statuses WHERE agreement_type = 'Training Contract')
