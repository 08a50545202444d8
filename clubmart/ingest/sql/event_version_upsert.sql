-- The latest version of each appointment.
SELECT event_id, event_key, event_type_key, start_time_key, location_key, deleted_at,
       count(*) OVER (PARTITION BY event_id) AS versions,
       min(loaded_at) OVER (PARTITION BY event_id) AS first_loaded_at
FROM club_events
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC, event_key DESC) = 1
