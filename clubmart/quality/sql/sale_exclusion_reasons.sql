-- Relationships by the first rule that excludes them.
SELECT r.location_key,
       CASE WHEN a.agreement_key IS NULL THEN 'no_agreement'
            WHEN (r.relationship_value > 0) IS NOT TRUE THEN 'no_value'
            WHEN t.agreement_type IS DISTINCT FROM 'Training Contract' THEN 'other_type'
            WHEN s.agreement_type IS DISTINCT FROM 'Training Contract' THEN 'other_status'
            WHEN d.date_id IS NULL THEN 'bad_sale_date'
            WHEN d.calendar_date > DATE '2024-02-15' THEN 'future_sale'
            WHEN (c.country IN ('USA', 'CAN')) IS NOT TRUE THEN 'other_club'
            WHEN m.current_type_key IS NULL OR m.is_test_member = 1 THEN 'other_member'
            ELSE 'counted' END AS reason,
       count(*) AS row_count, sum(coalesce(r.relationship_value, 0))::DECIMAL(22, 2) AS total_value
FROM relationships r
LEFT JOIN agreements a ON a.agreement_key = r.agreement_key
LEFT JOIN agreement_types t ON t.agreement_type_key = a.agreement_type_key
LEFT JOIN agreement_statuses s ON s.agreement_status_key = a.current_status_key
LEFT JOIN calendar_days d ON d.date_id = a.sale_date_key
LEFT JOIN clubs c ON c.location_key = r.location_key
LEFT JOIN club_members m ON m.customer_key = r.customer_key
GROUP BY ALL
