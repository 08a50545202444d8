-- The stream ends where the batch query does.
-- uses: consultations_scheduled_showed
SELECT * FROM consultations_scheduled_showed
