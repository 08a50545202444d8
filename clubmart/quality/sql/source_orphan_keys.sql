-- Null and unknown keys per link.
WITH uses (link, key, found) AS (
  SELECT 'activities.event_key', event_key,
         event_key IN (SELECT event_key FROM club_events) FROM activities
  UNION ALL SELECT 'activities.customer_key', customer_key,
         customer_key IN (SELECT customer_key FROM club_members) FROM activities
  UNION ALL SELECT 'relationships.customer_key', customer_key,
         customer_key IN (SELECT customer_key FROM club_members) FROM relationships
  UNION ALL SELECT 'club_events.location_key', location_key,
         location_key IN (SELECT location_key FROM clubs) FROM club_events
  UNION ALL SELECT 'relationships.location_key', location_key,
         location_key IN (SELECT location_key FROM clubs) FROM relationships
  UNION ALL SELECT 'relationships.agreement_key', agreement_key,
         agreement_key IN (SELECT agreement_key FROM agreements) FROM relationships
  UNION ALL SELECT 'invoice_details.agreement_id', agreement_id,
         agreement_id IN (SELECT agreement_id FROM agreements) FROM invoice_details
  UNION ALL SELECT 'agreements.agreement_type_key', agreement_type_key,
         agreement_type_key IN (SELECT agreement_type_key FROM agreement_types) FROM agreements
  UNION ALL SELECT 'agreements.current_status_key', current_status_key,
         current_status_key IN (SELECT agreement_status_key FROM agreement_statuses) FROM agreements
), links (link) AS (
  VALUES ('activities.event_key'), ('activities.customer_key'), ('relationships.customer_key'),
         ('club_events.location_key'), ('relationships.location_key'),
         ('relationships.agreement_key'), ('invoice_details.agreement_id'),
         ('agreements.agreement_type_key'), ('agreements.current_status_key')
)
SELECT l.link, count(u.link) AS total_rows, count(u.link) - count(key) AS null_rows,
       count(key) FILTER (found IS NOT TRUE) AS orphan_rows,
       count(DISTINCT key) FILTER (found IS NOT TRUE) AS orphan_keys
FROM links l LEFT JOIN uses u ON u.link = l.link
GROUP BY ALL
