-- Fill colour per filtered area from its score over the 5th-95th percentile domain, on five stops
-- (red, orange, yellow, lightgreen, green), channels rounded half up. Expects view filtered.
WITH dom AS (
    SELECT quantile_cont(opportunity_score, 0.05) AS vmin, quantile_cont(opportunity_score, 0.95) AS vmax FROM filtered
),
pos AS (
    SELECT f.census_block_group, f.opportunity_score AS v,
           CASE WHEN d.vmax = d.vmin THEN 0.0
                ELSE (least(greatest(f.opportunity_score, d.vmin), d.vmax) - d.vmin) / (d.vmax - d.vmin) * 4 END AS t
    FROM filtered f, dom d
),
seg AS (
    SELECT census_block_group, v, CAST(least(floor(t), 3) AS INTEGER) AS i, t - least(floor(t), 3) AS frac FROM pos
),
stops AS (SELECT [[255, 0, 0], [255, 165, 0], [255, 255, 0], [144, 238, 144], [0, 128, 0]] AS s)
SELECT census_block_group, v AS metric_value,
       CASE WHEN v IS NULL THEN NULL ELSE printf('#%02x%02x%02x',
           CAST(floor(s[i + 1][1] + (s[i + 2][1] - s[i + 1][1]) * frac + 0.5) AS INTEGER),
           CAST(floor(s[i + 1][2] + (s[i + 2][2] - s[i + 1][2]) * frac + 0.5) AS INTEGER),
           CAST(floor(s[i + 1][3] + (s[i + 2][3] - s[i + 1][3]) * frac + 0.5) AS INTEGER)) END AS fill_color
FROM seg, stops
