SELECT site, count(*) AS copies, count(DISTINCT archive) AS archives,
       count(DISTINCT (event_tag, white, black, result, utc_date, utc_time, white_elo, black_elo,
                       eco, opening, time_control, termination)) = 1 AS identical
FROM classified WHERE site IS NOT NULL GROUP BY site HAVING count(*) >= 2
