SELECT * EXCLUDE (characters) FROM cleaned_role_rows WHERE category = 'director'
