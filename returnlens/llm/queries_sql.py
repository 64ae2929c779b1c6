"""DuckDB reference queries for the corpus job results expressible in SQL. They share no logic with the Spark code."""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT doc_id, source, line, place, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM (
        SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
            generate_subscripts(string_split(text, chr(10)), 1) AS place
        FROM documents
    )
),
first_places AS (SELECT doc_id, bare, min(place) AS place FROM lines WHERE bare != '' GROUP BY ALL),
pages AS (
    SELECT DISTINCT source, list(bare ORDER BY place) AS content
    FROM documents LEFT JOIN first_places USING (doc_id) GROUP BY doc_id, source
),
boilerplate AS (
    SELECT source, bare
    FROM (SELECT source, count(*) OVER (PARTITION BY source) AS host_pages, content FROM pages), unnest(content) t(bare)
    GROUP BY source, bare, host_pages HAVING count(*) >= 3 AND count(*) / host_pages > 0.02
),
cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(b.bare) AS n_dropped_lines,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (b.bare IS NULL), '') AS text
    FROM lines l LEFT JOIN boilerplate b ON l.source IS NOT DISTINCT FROM b.source AND l.bare = b.bare
    GROUP BY doc_id
)
SELECT doc_id, source, coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped_lines, 0) AS n_dropped_lines, cleaned.text
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
