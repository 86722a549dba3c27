-- One row per threshold: values from `low` to `high`, rounded to six decimals, break it.
WITH limits (activity_class, parameter, comparison, caution, unsafe) AS (
    VALUES ('hiking', 'temperature', '>', 32, 35), ('hiking', 'temperature', '<', 15, 10),
           ('hiking', 'precipitation', '>', 2, 10), ('hiking', 'wind', '>', 15, 20),
           ('hiking', 'humidity', '>', 75, NULL), ('hiking', 'solar_radiation', '>', 800, 1000),
           ('beach', 'temperature', '>', 35, NULL), ('beach', 'temperature', '<', 20, NULL),
           ('beach', 'precipitation', '>', 1, 5), ('beach', 'wind', '>', 10, 15),
           ('beach', 'solar_radiation', '>', 700, NULL),
           ('event', 'temperature', '>', 33, NULL), ('event', 'temperature', '<', 18, NULL),
           ('event', 'precipitation', '>', 0.5, 2), ('event', 'wind', '>', 12, NULL),
           ('endurance', 'temperature', '>', 30, NULL), ('endurance', 'temperature', '<', 10, NULL),
           ('endurance', 'precipitation', '>', 1, NULL), ('endurance', 'wind', '>', 10, NULL),
           ('endurance', 'humidity', '>', 70, NULL), ('endurance', 'solar_radiation', '>', 600, NULL),
           ('general', 'temperature', '>', 28, NULL), ('general', 'temperature', '<', 20, NULL),
           ('general', 'precipitation', '>=', 0.5, NULL), ('general', 'wind', '>=', 10, NULL)
)
SELECT activity_class, parameter, severity, bound::DOUBLE AS threshold,
       if(comparison = '<', 'below', 'above') AS direction,
       CASE comparison WHEN '<' THEN '-inf'::DOUBLE WHEN '>' THEN threshold + 1e-7 ELSE threshold END AS low,
       if(comparison = '<', threshold - 1e-7, 'inf'::DOUBLE) AS high,
       activity_class = 'hiking' AND parameter = 'humidity' AS only_when_hot
FROM (SELECT *, unnest([1, 2]) AS severity, unnest([caution, unsafe]) AS bound FROM limits)
WHERE bound IS NOT NULL
