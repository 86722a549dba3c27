SELECT DISTINCT request_id,
       CASE WHEN regexp_matches(words, ' (hik|trek|mountain)') THEN 'hiking'
            WHEN regexp_matches(words, ' (beach|water|surf|swim)') THEN 'beach'
            WHEN regexp_matches(words, ' (event|picnic|gathering|concert)') THEN 'event'
            WHEN regexp_matches(words, ' (cycl|run|endurance)') THEN 'endurance'
            ELSE 'general' END AS activity_class
FROM (SELECT request_id, ' ' || regexp_replace(lower(activity_type), '[^a-z]', ' ', 'g') AS words
      FROM activity_requests)
