-- One row per training or scoring row and text column that the physics recipe encodes.
-- uses: joined_rows
SELECT split, row_id, unnest([1, 2, 3]) AS place, unnest(['room_type', 'location', 'hometype']) AS column_name,
    unnest([room_type, location, hometype]) AS level
FROM joined_rows
