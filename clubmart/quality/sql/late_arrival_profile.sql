-- Delays of each feed per business month.
WITH arrivals (source_table, date_id, loaded_on) AS (
  SELECT 'club_events', start_time_key, loaded_at::DATE FROM club_events
  UNION ALL SELECT 'agreements', sale_date_key, loaded_at::DATE FROM agreements
  UNION ALL SELECT 'activities', start_time_key, a.loaded_at::DATE
  FROM activities a JOIN club_events USING (event_key)
)
SELECT source_table, first_day_of_month AS first_day, count(*) AS row_count,
       count(*) FILTER (loaded_on > last_day_of_month + 10) AS late_rows,
       list_sort(list(loaded_on - calendar_date))[(count(*) * 99 + 99) // 100]::INT
         AS p99_delay_days,
       max(loaded_on - calendar_date)::INT AS max_delay_days
FROM arrivals JOIN calendar_days USING (date_id)
GROUP BY ALL
