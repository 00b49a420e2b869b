WITH split_texts AS (SELECT doc_id, source, split(nullif(text, ''), chr(10)) AS lines FROM documents),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split_texts)
),
spread AS (SELECT bare, count(DISTINCT [source]) AS n_sites FROM lines WHERE bare <> '' GROUP BY bare),
originals AS (
    SELECT doc_id FROM lines JOIN spread USING (bare) GROUP BY doc_id HAVING 2 * count_if(n_sites >= 4) <= count(*)
),
widespread AS (
    SELECT bare FROM spread WHERE n_sites >= 10
    UNION
    SELECT bare FROM lines SEMI JOIN originals USING (doc_id)
    WHERE bare <> '' GROUP BY bare HAVING count(DISTINCT [source]) >= 4
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(line, chr(10) ORDER BY place) AS kept_text
    FROM lines ANTI JOIN widespread USING (bare)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(len(lines), 0) AS n_lines, n_lines - coalesce(n_kept, 0) AS n_removed,
       strlen(coalesce(kept_text, '')) AS kept_bytes, sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split_texts LEFT JOIN kept USING (doc_id)
