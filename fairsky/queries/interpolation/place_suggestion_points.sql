WITH searches AS (
    SELECT DISTINCT search_id, query_text, coalesce(max_results, 5) AS wanted
    FROM place_searches WHERE wanted BETWEEN 1 AND 20
)
SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY place_id))::INT AS suggestion_rank,
       place_id, name, lat, lon, place_type, count(*) OVER (PARTITION BY search_id) AS match_count
FROM searches JOIN places ON contains(lower(name), lower(query_text))
QUALIFY suggestion_rank <= wanted
