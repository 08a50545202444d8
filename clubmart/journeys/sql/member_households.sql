-- Households, by following links from every member.
WITH RECURSIVE stakes AS (
  SELECT DISTINCT agreement_key, customer_key FROM relationships
  WHERE agreement_key IS NOT NULL AND customer_key IS NOT NULL
), reach (origin, customer_key) AS (
  SELECT customer_key, customer_key FROM stakes
  UNION
  SELECT r.origin, b.customer_key
  FROM reach r JOIN stakes a USING (customer_key) JOIN stakes b USING (agreement_key)
  WHERE b.customer_key > r.origin
), members AS (
  SELECT customer_key, min(origin) AS household_key FROM reach GROUP BY ALL
)
SELECT customer_key, household_key, household_members, household_agreements
FROM members
JOIN (SELECT household_key, count(DISTINCT customer_key) AS household_members,
             count(DISTINCT agreement_key) AS household_agreements
      FROM members JOIN stakes USING (customer_key) GROUP BY ALL) USING (household_key)
