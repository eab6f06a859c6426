SELECT * FROM cleaned_role_rows WHERE category = 'actor'
