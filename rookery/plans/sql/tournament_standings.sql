, played AS (
  SELECT *, regexp_extract(event_tag, '[^ ]*$') AS tournament, row_number() OVER (PARTITION BY site ORDER BY ordinal) AS k
  FROM classified
  WHERE (contains(event_tag, ' tournament ') OR contains(event_tag, ' swiss '))
    AND white IS NOT NULL AND black IS NOT NULL AND result IS NOT NULL),
counted AS (SELECT * FROM played WHERE site IS NULL OR k = 1),
side AS (
  SELECT tournament, white AS name, CASE winner WHEN 'W' THEN 1.0 WHEN 'D' THEN 0.5 ELSE 0 END AS p FROM counted
  UNION ALL
  SELECT tournament, black, CASE winner WHEN 'B' THEN 1.0 WHEN 'D' THEN 0.5 ELSE 0 END FROM counted),
total AS (SELECT tournament, name, count(*) AS games, sum(p)::DOUBLE AS points FROM side GROUP BY ALL)
SELECT t.tournament, t.name, t.games, t.points,
       1 + (SELECT count(*) FROM total o WHERE o.tournament = t.tournament AND o.points > t.points) AS rank
FROM total t
