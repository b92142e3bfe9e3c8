SELECT "Event", count(*) AS games, count(*) FILTER (WHERE "Winner" = 'W') AS white_wins,
       count(*) FILTER (WHERE "Winner" = 'B') AS black_wins,
       count(*) FILTER (WHERE "Winner" = 'D') AS draws,
       (count(*) FILTER (WHERE "Winner" = 'W') + 0.5 * count(*) FILTER (WHERE "Winner" = 'D'))
         / count(*) AS white_score
FROM games GROUP BY "Event"
