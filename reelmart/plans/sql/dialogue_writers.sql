SELECT * FROM title_principals WHERE category = 'writer' AND job = 'dialogue'
