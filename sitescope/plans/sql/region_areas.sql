-- The region's distinct block groups: state 'CA' and county 'San Francisco County', exactly.
SELECT DISTINCT census_block_group, state, county FROM block_groups
WHERE state = 'CA' AND county = 'San Francisco County'
