, pub AS (SELECT archive FROM archives WHERE published_at IS NOT NULL),
m AS (SELECT r.run_id, (SELECT count(*) FROM pub WHERE pub.archive GLOB r.source)::INT AS matched
      FROM ranking_runs r),
v AS (SELECT r.*, m.matched,
        CASE WHEN r.iterations IS NULL OR r.iterations < 1 THEN 'iterations'
             WHEN r.scope IS NULL OR NOT regexp_full_match(r.scope, '[A-Za-z0-9_]*') THEN 'scope'
             WHEN m.matched = 0 THEN 'source' END AS reason
      FROM ranking_runs r JOIN m USING (run_id))
SELECT run_id, reason IS NULL AS accepted, reason, matched AS matched_archives,
       CASE WHEN reason IS NULL AND sink = 'table' THEN 'ranking' || iterations::VARCHAR || scope END AS table_name
FROM v
