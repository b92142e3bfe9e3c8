, scope AS (SELECT DISTINCT scope FROM ranking_runs WHERE scope IS NOT NULL)
SELECT s.scope, c.event_class, count(*) AS records
FROM classified c JOIN scope s
  ON CASE WHEN s.scope = 'ALL_GAMES' THEN c.event_class IN ('Classical', 'Bullet', 'Blitz', 'Rapid')
          ELSE starts_with(c.event_class, s.scope) END
WHERE c.event_class IS NOT NULL
GROUP BY s.scope, c.event_class
