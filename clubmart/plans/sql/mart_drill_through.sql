-- The distinct items behind each measure of the reported club-months.
-- uses: visits, sales, sale_renewal_flags, club_month_spine
WITH pairs AS (
  SELECT v.segment, v.location_key, s.first_day, customer_key, s.agreement_id,
         v.start_time_key = s.sale_date_key AS same_day, came AND live AS attended
  FROM visits v JOIN sales s USING (customer_key, location_id)
), items AS (
  SELECT segment, location_key, first_day, 'scheduled' AS measure_name, event_id,
         NULL::BIGINT AS customer_key, NULL::BIGINT AS agreement_id
  FROM visits WHERE live AND event_id IS NOT NULL
  UNION
  SELECT segment, location_key, first_day, 'showed', event_id, NULL, NULL
  FROM visits WHERE live AND came AND event_id IS NOT NULL
  UNION
  SELECT segment, location_key, first_day, 'new_from_fc', NULL, customer_key, agreement_id
  FROM pairs WHERE same_day AND attended
  UNION
  SELECT segment, location_key, first_day, 'members_from_fc', NULL, customer_key, NULL
  FROM pairs WHERE same_day AND attended AND segment = 'std'
  UNION
  SELECT segment, location_key, first_day, 'new_not_from_fc', NULL, customer_key, agreement_id
  FROM pairs WHERE NOT same_day
  UNION
  SELECT segment, location_key, date_trunc('month', sale_date)::DATE, 'renewed', NULL, NULL,
         agreement_id
  FROM sale_renewal_flags WHERE is_renewal AND agreement_id IS NOT NULL
)
SELECT * FROM items SEMI JOIN club_month_spine USING (location_key, first_day)
