, rated AS (
  SELECT "ECO", "Winner", ("WightRating"::BIGINT + "BlackRating"::BIGINT) / 2 AS mean_rating FROM games
  WHERE regexp_full_match("WightRating", '[0-9]+') AND regexp_full_match("BlackRating", '[0-9]+'))
SELECT "ECO", (floor(mean_rating / 200) * 200)::BIGINT AS band, count(*) AS games,
       count(*) FILTER (WHERE "Winner" = 'W') AS white_wins,
       count(*) FILTER (WHERE "Winner" = 'B') AS black_wins,
       count(*) FILTER (WHERE "Winner" = 'D') AS draws,
       (count(*) FILTER (WHERE "Winner" = 'W') + 0.5 * count(*) FILTER (WHERE "Winner" = 'D')) / count(*) AS white_score
FROM rated GROUP BY ALL
