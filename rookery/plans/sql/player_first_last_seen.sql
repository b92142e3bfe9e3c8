, t AS (
  SELECT white, black, try_strptime(utc_date || ' ' || utc_time, '%Y.%m.%d %H:%M:%S') AS ts
  FROM classified
  WHERE regexp_full_match(utc_date, '[0-9]{4}\.[0-9]{2}\.[0-9]{2}')
    AND regexp_full_match(utc_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')),
s AS (SELECT white AS name, ts FROM t WHERE ts IS NOT NULL AND white IS NOT NULL
      UNION ALL SELECT black, ts FROM t WHERE ts IS NOT NULL AND black IS NOT NULL)
SELECT name, min(ts) AS first_seen, max(ts) AS last_seen,
       count(DISTINCT date_trunc('month', ts))::INT AS active_months
FROM s GROUP BY name
