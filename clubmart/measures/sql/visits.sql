-- Activities of counted members at consultations of known clubs.
-- uses: member_segments
SELECT a.event_key, a.customer_key, a.current_status_key, m.segment, c.location_key, c.location_id,
       e.event_id, e.start_time_key, e.deleted_at, greatest(a.loaded_at, e.loaded_at) AS loaded_at,
       d.calendar_date AS visit_date, d.first_day_of_month AS first_day,
       a.current_status_key IS NOT DISTINCT FROM 7 AS came,
       coalesce(e.deleted_at >= d.last_day_of_month, true) AS live
FROM activities a
JOIN club_events e ON e.event_key = a.event_key AND e.event_type_key = 8
JOIN clubs c ON c.location_key = e.location_key
JOIN member_segments m ON m.customer_key = a.customer_key
LEFT JOIN calendar_days d ON d.date_id = e.start_time_key
