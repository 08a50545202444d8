-- Every faulty date key of events and agreements.
WITH date_keys AS (
  SELECT 'start_time_key' AS column_name, event_key AS row_key, start_time_key AS raw_value
  FROM club_events
  UNION ALL SELECT 'sale_date_key', agreement_key, sale_date_key FROM agreements
  UNION ALL SELECT 'start_date_key', agreement_key, start_date_key FROM agreements
  UNION ALL SELECT 'end_date_key', agreement_key, end_date_key FROM agreements
)
SELECT *,
       CASE WHEN raw_value IS NULL THEN 'missing'
            WHEN raw_value NOT BETWEEN 10000000 AND 99999999
              OR try_strptime(raw_value::VARCHAR, '%Y%m%d') IS NULL THEN 'impossible'
            WHEN column_name IN ('start_time_key', 'sale_date_key')
              AND raw_value NOT IN (SELECT date_id FROM calendar_days) THEN 'off_calendar'
       END AS reason
FROM date_keys
WHERE reason IS NOT NULL
