-- The rows that change an agreement's terms, each valid until the next one.
WITH decisive AS (
  SELECT * FROM agreements WHERE agreement_id IS NOT NULL
  QUALIFY agreement_key = max(agreement_key) OVER (PARTITION BY agreement_id, loaded_at)
), opening AS (
  SELECT *, [agreement_type_key, current_status_key, sale_date_key, start_date_key, end_date_key,
             renew_type, renewal_cycle, billing_cycle] AS terms
  FROM decisive
  QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY agreement_id ORDER BY loaded_at)
)
SELECT agreement_id, row_number() OVER history AS version_number,
       * EXCLUDE (agreement_id, loaded_at, terms),
       loaded_at AS valid_from, lead(loaded_at) OVER history AS valid_to
FROM opening
WINDOW history AS (PARTITION BY agreement_id ORDER BY loaded_at)
