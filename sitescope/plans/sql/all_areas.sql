-- Every distinct block group of every state and county.
SELECT DISTINCT census_block_group, state, county FROM block_groups
