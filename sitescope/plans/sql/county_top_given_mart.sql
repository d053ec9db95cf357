-- Top ten areas per county by score, ties to the smaller key. Expects view mart.
SELECT state, county, CAST(rank_in_county AS INTEGER) AS rank_in_county, census_block_group, total_population,
       opportunity_score, opportunity_tier, is_underserved
FROM (
    SELECT *, row_number() OVER (PARTITION BY state, county ORDER BY opportunity_score DESC, census_block_group) AS rank_in_county
    FROM mart
)
WHERE rank_in_county <= 10
