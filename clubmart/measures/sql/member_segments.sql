-- Counted members and their segment.
SELECT customer_key, current_type_key, if(current_type_key = 5, 'ppv', 'std') AS segment
FROM club_members
WHERE is_test_member IS DISTINCT FROM 1 AND current_type_key IS NOT NULL
