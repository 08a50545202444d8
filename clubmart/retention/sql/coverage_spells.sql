-- Spells, each opened by a start whose day before no period of the member covers.
-- uses: training_sales
WITH periods AS (
  SELECT customer_key, agreement_id, start_date, expires_at::DATE AS expires_on
  FROM training_sales WHERE start_date <= expires_at::DATE
), openings AS (
  SELECT DISTINCT customer_key, start_date AS spell_start FROM periods p
  WHERE NOT EXISTS (SELECT 1 FROM periods o WHERE o.customer_key = p.customer_key
                      AND p.start_date - 1 BETWEEN o.start_date AND o.expires_on)
), spells AS (
  SELECT p.customer_key, spell_start, max(expires_on) AS spell_end,
         count(DISTINCT agreement_id) AS agreements
  FROM periods p ASOF JOIN openings o
    ON p.customer_key = o.customer_key AND p.start_date >= o.spell_start
  GROUP BY ALL
)
SELECT *,
       (spell_start - lag(spell_end) OVER (PARTITION BY customer_key ORDER BY spell_start) - 1)::INT
         AS lapse_days
FROM spells
