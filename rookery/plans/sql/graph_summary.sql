, scope(sc) AS (VALUES ('ALL_GAMES'), ('Classical'), ('Bullet'), ('Blitz'), ('Rapid')),
se AS (
  SELECT sc, CASE WHEN result = '1-0' THEN white ELSE black END AS s,
         CASE WHEN result = '1-0' THEN black ELSE white END AS d
  FROM classified JOIN scope
    ON CASE WHEN sc = 'ALL_GAMES' THEN event_class IN ('Classical', 'Bullet', 'Blitz', 'Rapid')
            ELSE starts_with(event_class, sc) END
  WHERE result IN ('1-0', '0-1') AND white IS NOT NULL AND black IS NOT NULL),
ends AS (SELECT sc, s AS name, 1 AS o, 0 AS i FROM se UNION ALL SELECT sc, d, 0, 1 FROM se),
pv AS (SELECT sc, name, sum(o) AS o, sum(i) AS i FROM ends GROUP BY sc, name),
stats AS (
  SELECT scope.sc,
         (SELECT count(*) FROM se WHERE se.sc = scope.sc) AS edges,
         (SELECT count(*) FROM (SELECT DISTINCT s, d FROM se WHERE se.sc = scope.sc)) AS distinct_pairs,
         (SELECT count(*) FROM se WHERE se.sc = scope.sc AND s = d) AS self_loops,
         (SELECT count(*) FROM pv WHERE pv.sc = scope.sc AND i > 0 AND o = 0) AS sinks,
         (SELECT count(*) FROM pv WHERE pv.sc = scope.sc) AS touched
  FROM scope)
SELECT sc AS scope, (SELECT count(*) FROM classified) AS records,
       (SELECT count(*) FROM games) AS games_rows, (SELECT count(*) FROM players) AS vertices,
       edges, distinct_pairs, self_loops, sinks,
       (SELECT count(*) FROM players) - touched AS isolated
FROM stats
