, slot AS (SELECT white AS name, 1 AS w, 0 AS b FROM classified WHERE white IS NOT NULL
              UNION ALL SELECT black, 0, 1 FROM classified WHERE black IS NOT NULL)
SELECT name, sum(w)::BIGINT AS games_as_white, sum(b)::BIGINT AS games_as_black FROM slot GROUP BY name
