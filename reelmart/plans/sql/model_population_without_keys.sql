SELECT * FROM population_facts
