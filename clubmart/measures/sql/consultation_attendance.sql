-- Distinct statuses of members at consultations.
-- uses: visits
SELECT DISTINCT event_key, customer_key, current_status_key, segment, location_key, location_id,
       start_time_key, coalesce(deleted_at::DATE, DATE '2999-12-31') AS deleted_on
FROM visits
