-- Game records of the landed chunks: the distinct chunks of each archive
-- joined in seq order, cut into records at lines starting with '[Event ',
-- with the first value of each tag. Used as the first CTEs of the others.
WITH RECURSIVE chunk AS (SELECT DISTINCT archive, seq, body FROM pgn_chunks),
archive_text AS (
  SELECT archive, string_agg(body, '' ORDER BY seq) AS t FROM chunk GROUP BY archive),
line AS (
  SELECT archive, generate_subscripts(string_split(t, chr(10)), 1) AS i,
         unnest(string_split(t, chr(10))) AS l
  FROM archive_text),
numbered AS (
  SELECT archive, i, l,
         sum(CASE WHEN starts_with(l, '[Event ')
                    OR (i = 1 AND starts_with(l, chr(65279) || '[Event ')) THEN 1 ELSE 0 END)
           OVER (PARTITION BY archive ORDER BY i ROWS UNBOUNDED PRECEDING) AS rec
  FROM line),
tag AS (
  SELECT archive, rec, i,
         regexp_extract(l, '^\[([A-Za-z0-9_]+) "(.*)"\][ \t]*\r?$', 1) AS k,
         regexp_extract(l, '^\[([A-Za-z0-9_]+) "(.*)"\][ \t]*\r?$', 2) AS v
  FROM numbered WHERE rec > 0),
records AS (
  SELECT archive, rec,
         arg_min(v, i) FILTER (WHERE k = 'Event') AS event_tag,
         arg_min(v, i) FILTER (WHERE k = 'White') AS white,
         arg_min(v, i) FILTER (WHERE k = 'Black') AS black,
         arg_min(v, i) FILTER (WHERE k = 'Result') AS result,
         arg_min(v, i) FILTER (WHERE k = 'UTCDate') AS utc_date,
         arg_min(v, i) FILTER (WHERE k = 'UTCTime') AS utc_time,
         arg_min(v, i) FILTER (WHERE k = 'WhiteElo') AS white_elo,
         arg_min(v, i) FILTER (WHERE k = 'BlackElo') AS black_elo,
         arg_min(v, i) FILTER (WHERE k = 'ECO') AS eco,
         arg_min(v, i) FILTER (WHERE k = 'Opening') AS opening,
         arg_min(v, i) FILTER (WHERE k = 'TimeControl') AS time_control,
         arg_min(v, i) FILTER (WHERE k = 'Termination') AS termination,
         arg_min(v, i) FILTER (WHERE k = 'Site') AS site
  FROM tag GROUP BY archive, rec),
classified AS (
  SELECT *,
         (row_number() OVER (ORDER BY archive, rec) - 1)::BIGINT AS ordinal,
         split_part(substr(event_tag, 7), ' ', 1) AS event_class,
         CASE WHEN result = '1-0' THEN 'W' WHEN result = '0-1' THEN 'B'
              WHEN result IS NOT NULL THEN 'D' END AS winner,
         (event_tag IS NOT NULL AND white IS NOT NULL AND black IS NOT NULL
          AND result IS NOT NULL AND utc_date IS NOT NULL AND utc_time IS NOT NULL
          AND white_elo IS NOT NULL AND black_elo IS NOT NULL AND eco IS NOT NULL
          AND opening IS NOT NULL AND time_control IS NOT NULL
          AND termination IS NOT NULL) AS complete
  FROM records),
games AS (
  SELECT archive, ordinal, site, event_class AS "Event", white AS "WightName",
         black AS "BlackName", winner AS "Winner", white_elo AS "WightRating",
         black_elo AS "BlackRating", eco AS "ECO", opening AS "Opening",
         time_control, utc_date AS "Date", utc_time AS "Time", termination AS "Termination"
  FROM classified
  WHERE complete AND event_class IN ('Classical', 'Bullet', 'Blitz', 'Rapid')),
players AS (
  SELECT white AS name FROM classified WHERE white IS NOT NULL
  UNION SELECT black FROM classified WHERE black IS NOT NULL),
player_ids AS (
  SELECT name, ((('0x' || substr(md5(name), 17, 16))::UBIGINT & 4611686018427387903)::BIGINT
                - 9223372036854775807 - 1) AS id FROM players),
edges AS (
  SELECT CASE WHEN result = '1-0' THEN white ELSE black END AS s,
         CASE WHEN result = '1-0' THEN black ELSE white END AS d,
         event_class AS event, winner, white, black, ordinal
  FROM classified
  WHERE result IN ('1-0', '0-1') AND white IS NOT NULL AND black IS NOT NULL
    AND event_class IN ('Classical', 'Bullet', 'Blitz', 'Rapid'))
