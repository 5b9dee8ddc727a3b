WITH lines AS (
    SELECT doc_id, source, line, position, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
    )
), judged AS (
    SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 5 AS removed FROM lines
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT removed), '') AS text,
           count(*) AS n_lines, count(*) FILTER (removed) AS n_lines_removed
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, coalesce(cleaned.text, documents.text) AS text, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_lines_removed, 0) AS n_lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
