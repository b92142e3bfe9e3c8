, c AS (SELECT DISTINCT archive, seq, landed_at, body FROM pgn_chunks)
SELECT c.archive, c.seq, c.landed_at,
       (epoch_us(c.landed_at) - epoch_us(a.published_at)) / 3.6e9 AS delay_hours,
       (len(regexp_extract_all(c.body, '(?m)^\[Event ')) +
        CASE WHEN starts_with(c.body, chr(65279) || '[Event ') THEN 1 ELSE 0 END)::BIGINT AS games
FROM c JOIN archives a USING (archive)
WHERE a.published_at IS NOT NULL AND c.landed_at > a.published_at
