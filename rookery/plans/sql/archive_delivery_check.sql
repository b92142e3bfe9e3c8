, landed AS (SELECT archive, seq, sha256(body) AS h FROM chunk),
listed AS (SELECT DISTINCT archive, seq, lower(sha256) AS h FROM chunk_manifest)
SELECT archive, seq, CASE WHEN landed.h IS NULL THEN 'missing' WHEN listed.h IS NULL THEN 'unlisted' ELSE 'altered' END AS problem
FROM landed FULL JOIN listed USING (archive, seq) WHERE landed.h IS DISTINCT FROM listed.h
