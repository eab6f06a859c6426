-- The data lines that load.
SELECT * FROM checked_lines WHERE reason IS NULL
