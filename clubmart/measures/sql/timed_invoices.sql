-- Invoice rows with their response time, if it prints back as the same text.
SELECT * EXCLUDE (moment),
       if(strftime(moment, '%Y-%m-%d %H:%M:%S') = response_time AND year(moment) >= 1, moment, NULL)
         AS responded_at
FROM (SELECT *, try_strptime(response_time, '%Y-%m-%d %H:%M:%S') AS moment FROM invoice_details)
