SELECT event_tag, split_part(substr(event_tag, 7), ' ', 1) AS event_class,
       count(*) AS records FROM classified GROUP BY event_tag
