-- Per document: its quality counts, whether it is too short or repetitive, and whether every default rule keeps it.
WITH texts AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS row_no, content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS content FROM documents)
),
windows AS (
    SELECT row_no, unnest(range(len(words))) AS start,
        unnest(list_zip(words, words[2:], words[3:], words[4:], words[5:])) AS run
    FROM texts
),
repeated AS (
    SELECT row_no, start FROM windows WHERE run[5] IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1
),
covered AS (
    SELECT row_no, count(DISTINCT start + step) AS n_covered FROM repeated, range(5) AS steps(step) GROUP BY row_no
),
counted AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(regexp_extract_all(content, '\p{Lu}{2,}')) AS n_capital_runs,
        len([word FOR word IN words IF regexp_matches(word, '\p{L}')]) AS n_letter_words
    FROM texts LEFT JOIN covered USING (row_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND 2 * n_dup_lines <= n_lines AND 4 * n_symbols <= n_words AND 2 * n_capital_runs <= n_words
        AND 5 * n_letter_words >= 2 * n_words AND word_chars BETWEEN 2 * n_words AND 20 * n_words AS kept
FROM counted
