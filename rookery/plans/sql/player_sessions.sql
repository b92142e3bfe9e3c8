, timed AS (
  SELECT *, try_strptime(utc_date || ' ' || utc_time, '%Y.%m.%d %H:%M:%S') AS ts
  FROM classified
  WHERE regexp_full_match(utc_date, '[0-9]{4}\.[0-9]{2}\.[0-9]{2}')
    AND regexp_full_match(utc_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')),
once AS (SELECT * FROM timed WHERE ts IS NOT NULL
         QUALIFY site IS NULL OR row_number() OVER (PARTITION BY site ORDER BY ordinal) = 1),
slot AS (SELECT white AS name, ts, ordinal FROM once WHERE white IS NOT NULL
         UNION SELECT black, ts, ordinal FROM once WHERE black IS NOT NULL),
opened AS (
  SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY name ORDER BY ts, ordinal) + INTERVAL 60 MINUTE, true)::INT AS opens FROM slot),
counted AS (SELECT *, sum(opens) OVER (PARTITION BY name ORDER BY ts, ordinal) AS session FROM opened)
SELECT name, min(ts) AS first_start, max(ts) AS last_start, count(*) AS games, epoch(max(ts) - min(ts)) / 60.0 AS minutes
FROM counted GROUP BY name, session
