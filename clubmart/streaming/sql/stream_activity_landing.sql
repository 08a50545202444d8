-- Each activity fact with its first arrival.
SELECT event_key, customer_key, current_status_key, min(loaded_at) AS first_loaded_at
FROM activities
WHERE event_key IS NOT NULL AND customer_key IS NOT NULL
GROUP BY ALL
