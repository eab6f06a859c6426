SELECT * FROM checked_credits WHERE missing_film OR missing_person
