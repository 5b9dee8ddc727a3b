-- uses: mortality_by_group
SELECT * FROM mortality_by_group
