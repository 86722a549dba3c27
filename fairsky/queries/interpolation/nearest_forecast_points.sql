-- uses: request_distances
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY round(km, 6), lat, lon))::INT AS neighbour_rank,
       lat, lon, km AS distance_km, km < 0.01 AS is_exact
FROM request_distances
QUALIFY neighbour_rank <= 3
