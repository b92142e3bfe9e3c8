, deg AS (
  SELECT p.name, (SELECT count(*) FROM edges e WHERE e.s = p.name) AS o,
         (SELECT count(*) FROM edges e WHERE e.d = p.name) AS n FROM players p)
SELECT 'out' AS direction, o::BIGINT AS degree, count(*) AS players FROM deg GROUP BY o
UNION ALL SELECT 'in', n::BIGINT, count(*) FROM deg GROUP BY n
