-- uses: request_reach
SELECT request_id, total_records, interpolation_used, round(near, 2) AS nearest_distance_km,
       round(far, 2) AS furthest_distance_km, confidence, far > 200 AND far - near > 100 AS spread_warning,
       near > 20 AS needs_caveat,
       CASE WHEN NOT interpolation_used THEN 'The forecast was made for exactly this location.'
            ELSE 'The forecast is estimated from points at least ' || round(near, 1) || ' km away, ' || CASE confidence
                WHEN 'high' THEN 'which is practically on the spot.'
                WHEN 'medium' THEN 'in the same area, so it should hold well.'
                WHEN 'low' THEN 'in a neighbouring region, so local weather may differ.'
                ELSE 'in a distant region, so treat it as a rough guide only.' END END AS confidence_message
FROM request_reach
