, arch_players AS (
  SELECT DISTINCT archive, white AS name FROM classified WHERE white IS NOT NULL
  UNION SELECT DISTINCT archive, black FROM classified WHERE black IS NOT NULL),
ae AS (SELECT archive, s, d FROM edges JOIN classified USING (ordinal)),
dir_edges AS (SELECT archive, 'inner' AS dir, s, d FROM ae UNION ALL SELECT archive, 'outer', d, s FROM ae),
w AS (SELECT archive, dir, s, d, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY archive, dir, s) AS p
      FROM dir_edges GROUP BY archive, dir, s, d),
graphs AS (SELECT archive, dir, name FROM arch_players, (VALUES ('inner'), ('outer')) t(dir)),
r(i, archive, dir, name, x) AS (
  SELECT 0, archive, dir, name, 1.0::DOUBLE FROM graphs
  UNION ALL
  SELECT i + 1, archive, dir, name, 0.15 + 0.85 * sum(m)
  FROM (SELECT i, archive, dir, name, 0.0::DOUBLE AS m FROM r
        UNION ALL
        SELECT r.i, r.archive, r.dir, w.d, r.x * w.p FROM r
        JOIN w ON w.archive = r.archive AND w.dir = r.dir AND w.s = r.name)
  WHERE i < 5 GROUP BY i, archive, dir, name),
scores AS (
  SELECT archive, dir, name,
         x * count(*) OVER (PARTITION BY archive, dir) / sum(x) OVER (PARTITION BY archive, dir) AS score
  FROM r WHERE i = 5)
SELECT archive, name, max(score) FILTER (WHERE dir = 'inner') AS "innerPRgraph",
       max(score) FILTER (WHERE dir = 'outer') AS "outerPRgraph"
FROM scores GROUP BY archive, name
