, und AS (SELECT DISTINCT least(s, d) AS a, greatest(s, d) AS b FROM edges WHERE s <> d),
nb AS (SELECT a AS v, b AS u FROM und UNION ALL SELECT b, a FROM und),
tri AS (SELECT x.a, x.b, y.b AS c FROM und x JOIN und y ON y.a = x.b JOIN und z ON z.a = x.a AND z.b = y.b),
per AS (SELECT v, count(*) AS t FROM (SELECT a AS v FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri) GROUP BY v)
SELECT p.name, coalesce(per.t, 0) AS triangles,
       (SELECT count(*) FROM nb WHERE nb.v = p.name) AS neighbours
FROM players p LEFT JOIN per ON per.v = p.name
