SELECT * FROM gdp_facts
