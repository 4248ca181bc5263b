-- Each document without the lines covered by a window of three that occurred before.
WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS line_no
    FROM documents
    WHERE text <> ''
), windows AS (
    SELECT doc_id, line_no, [line, lead(line) OVER own, lead(line, 2) OVER own] AS content
    FROM lines
    WINDOW own AS (PARTITION BY doc_id ORDER BY line_no)
), later AS (
    SELECT doc_id, line_no
    FROM windows
    WHERE content[3] IS NOT NULL AND regexp_matches(array_to_string(content, ''), '[^ \t-\r]')
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, line_no) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(line_no, line_no + 3)) AS line_no, true AS removed
    FROM later
), rebuilt AS (
    SELECT doc_id, count(*) AS n_lines, count(removed) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (removed IS NULL), '') AS text
    FROM lines LEFT JOIN covered USING (doc_id, line_no)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed,
       coalesce(rebuilt.text, documents.text) AS text
FROM documents LEFT JOIN rebuilt USING (doc_id)
