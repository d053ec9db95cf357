-- Positions of the first part's outer ring of each valid region area, in stored order.
-- Expects view valid_geographies.
SELECT census_block_group, CAST(i - 1 AS INTEGER) AS vertex_index, g[1][1][i][2] AS lat, g[1][1][i][1] AS lon
FROM (
    SELECT v.census_block_group, v.g, unnest(range(1, len(v.g[1][1]) + 1)) AS i
    FROM valid_geographies v
    JOIN (SELECT DISTINCT census_block_group FROM block_groups
          WHERE state = 'CA' AND county = 'San Francisco County') r USING (census_block_group)
)
