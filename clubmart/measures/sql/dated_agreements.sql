-- Agreements with their start and end, null unless the key is a real date.
SELECT *,
       if(start_date_key BETWEEN 10000000 AND 99999999,
          try_strptime(start_date_key::VARCHAR, '%Y%m%d')::DATE, NULL) AS start_date,
       if(end_date_key BETWEEN 10000000 AND 99999999,
          try_strptime(end_date_key::VARCHAR, '%Y%m%d')::DATE, NULL) AS end_date
FROM agreements
