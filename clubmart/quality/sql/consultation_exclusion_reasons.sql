-- Consultations by the first rule that excludes them.
-- uses: member_segments
WITH marked AS (
  SELECT e.location_key, e.event_id,
         CASE WHEN c.location_key IS NULL THEN 'no_club'
              WHEN d.date_id IS NULL THEN 'bad_date'
              WHEN d.calendar_date < DATE '2019-01-01' THEN 'too_early'
              WHEN NOT EXISTS (SELECT 1 FROM activities a WHERE a.event_key = e.event_key)
                THEN 'no_activity'
              WHEN NOT EXISTS (SELECT 1 FROM activities a JOIN member_segments USING (customer_key)
                               WHERE a.event_key = e.event_key) THEN 'no_counted_member'
              WHEN e.deleted_at < d.last_day_of_month THEN 'deleted'
              WHEN e.event_id IS NULL THEN 'no_id'
              ELSE 'counted' END AS reason
  FROM club_events e
  LEFT JOIN clubs c ON c.location_key = e.location_key
  LEFT JOIN calendar_days d ON d.date_id = e.start_time_key
  WHERE e.event_type_key = 8
)
SELECT location_key, reason, count(*) AS event_rows, count(DISTINCT event_id) AS event_ids
FROM marked
GROUP BY ALL
