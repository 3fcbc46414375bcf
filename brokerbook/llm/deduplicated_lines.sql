WITH lines AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place,
           list_distinct(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words
    FROM (
        SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
               generate_subscripts(string_split(text, chr(10)), 1) AS line_no
        FROM documents
    )
), tokens AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS uses
    FROM (SELECT place, len(words) AS size, unnest(words) AS word FROM lines)
), rarest AS (
    SELECT * FROM tokens QUALIFY row_number() OVER (PARTITION BY place ORDER BY uses, word) <= size // 5 + 1
), candidates AS (
    SELECT DISTINCT a.place AS earlier, b.place AS later
    FROM rarest a JOIN rarest b ON a.word = b.word AND a.place < b.place
    WHERE 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
), repeated AS (
    SELECT DISTINCT later FROM candidates JOIN lines a ON a.place = earlier JOIN lines b ON b.place = later
    WHERE 9 * len(list_distinct(a.words || b.words)) <= 5 * (len(a.words) + len(b.words))
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (later IS NULL), '') AS text,
           count(later) AS removed
    FROM lines LEFT JOIN repeated ON later = place GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(removed, 0) AS n_removed_lines FROM documents LEFT JOIN cleaned USING (doc_id)
