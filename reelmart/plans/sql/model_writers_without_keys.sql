SELECT * FROM role_rows WHERE category = 'writer'
