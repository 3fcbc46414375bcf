WITH RECURSIVE runs AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[A-Za-z\x{C0}-\x{FF}]+'
    )) AS word
    FROM documents
), words AS (
    SELECT word, count(*) AS n FROM runs WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
), cuts AS (
    SELECT word, n, place, left(word, place) || substring(word, place + 2) AS rest
    FROM (SELECT word, n, unnest(range(length(word))) AS place FROM words)
), pairs AS (
    SELECT a.word, b.word AS other, b.n AS other_n FROM cuts a JOIN cuts b USING (place, rest) WHERE a.word != b.word
    UNION SELECT a.word, b.word, b.n FROM cuts a JOIN words b ON a.rest = b.word
    UNION SELECT b.word, a.word, a.n FROM cuts a JOIN words b ON a.rest = b.word
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS n_near FROM pairs
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY other_n DESC, other) = 1
), forms AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
           CASE WHEN other_n >= 2 * n THEN other END AS form, CASE WHEN other_n >= 2 * n THEN other_n END AS form_n
    FROM words LEFT JOIN ranked USING (word)
), roots AS (
    SELECT word, word AS root FROM forms WHERE form IS NULL
    UNION ALL SELECT forms.word, root FROM forms JOIN roots ON forms.form = roots.word
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
