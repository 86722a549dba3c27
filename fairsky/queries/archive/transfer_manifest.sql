SELECT 1::BIGINT AS line_no, 'TsvHttpData-1.0' AS line
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY object_key), 'https://grid-store.example/' || object_key
FROM store_objects
WHERE starts_with(object_key, 'grids/daily.zarr/')
