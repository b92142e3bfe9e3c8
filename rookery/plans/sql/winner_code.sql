SELECT result, CASE WHEN result = '1-0' THEN 'W' WHEN result = '0-1' THEN 'B'
       WHEN result IS NOT NULL THEN 'D' END AS winner, count(*) AS records
FROM classified GROUP BY result
