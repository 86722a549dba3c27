-- uses: checked_payloads
WITH codes AS (
    SELECT * EXCLUDE (body), unnest(map_entries(
        (if(outcome = 'accepted', body, NULL) -> '$.properties.parameter')::MAP(VARCHAR, JSON))) AS series
    FROM checked_payloads
), entries AS (
    SELECT * EXCLUDE (series), series.key AS code,
           unnest(map_entries(if(json_type(series.value) = 'OBJECT', series.value, NULL)::MAP(VARCHAR, JSON))) AS entry
    FROM codes
), typed AS (
    SELECT * EXCLUDE (entry), entry.key || if(resolution = 'daily', '00', '') AS hour_key,
           if(json_type(entry.value) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(entry.value AS DOUBLE), NULL)
               AS number
    FROM entries
)
SELECT *, if(number > -900, number, NULL) AS value,
       if(regexp_full_match(hour_key, '[0-9]{8}([01][0-9]|2[0-3])'), try_strptime(hour_key, '%Y%m%d%H'), NULL) AS ts
FROM typed
