, pair AS (SELECT s, d, count(*) AS games FROM edges GROUP BY s, d)
SELECT ps.id AS src, pd.id AS dst, games,
       games / sum(games) OVER (PARTITION BY s) AS weight
FROM pair JOIN player_ids ps ON ps.name = s JOIN player_ids pd ON pd.name = d
