-- uses: master_incidence, load_denominators
SELECT * FROM master_incidence SEMI JOIN load_denominators USING (county_fips, year)
