WITH
-- include: llm/document_words,
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS passage
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
twins AS (SELECT doc_id, place FROM windows QUALIFY count(passage) OVER (PARTITION BY doc_id, passage) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeats
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM twins)
    GROUP BY doc_id
),
lined AS (
    SELECT *, [line FOR line IN split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM worded
)
SELECT doc_id, len(words) AS n_words,
       length(coalesce(array_to_string(words, ''), '')) AS word_chars,
       len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_repeats, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
