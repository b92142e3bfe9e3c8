SELECT ordinal, archive,
  CASE WHEN event_tag IS NULL THEN 'missing:Event' WHEN white IS NULL THEN 'missing:White'
       WHEN black IS NULL THEN 'missing:Black' WHEN result IS NULL THEN 'missing:Result'
       WHEN utc_date IS NULL THEN 'missing:UTCDate' WHEN utc_time IS NULL THEN 'missing:UTCTime'
       WHEN white_elo IS NULL THEN 'missing:WhiteElo' WHEN black_elo IS NULL THEN 'missing:BlackElo'
       WHEN eco IS NULL THEN 'missing:ECO' WHEN opening IS NULL THEN 'missing:Opening'
       WHEN time_control IS NULL THEN 'missing:TimeControl'
       WHEN termination IS NULL THEN 'missing:Termination'
       ELSE 'class:' || event_class END AS reason
FROM classified
WHERE NOT (complete AND event_class IN ('Classical', 'Bullet', 'Blitz', 'Rapid'))
