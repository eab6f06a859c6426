-- Per document: its words, and the number, first place, last place and labels of the three base licence notices.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
found AS (
    SELECT doc_id, len(words) AS n_words, list_filter(
        list_transform(list_zip(words, words[2:], words[3:]), lambda run, place: {
            'start': place - 1,
            'label': CASE
                WHEN run[1] = 'cc' AND run[2] = 'by' THEN 'cc-by'
                WHEN run[1] = 'general' AND run[2] = 'public' AND run[3] = 'license' THEN 'gpl'
                WHEN run[1] = 'all' AND run[2] = 'rights' AND run[3] = 'reserved' THEN 'reserved'
            END
        }),
        lambda notice: notice.label IS NOT NULL
    ) AS notices
    FROM texts
)
SELECT doc_id, n_words, len(notices) AS n_base, notices[1].start AS first_word, notices[-1].start AS last_word,
    coalesce(array_to_string(list_sort(list_distinct([notice.label FOR notice IN notices])), ','), '') AS base_labels
FROM found
