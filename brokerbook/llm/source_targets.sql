-- Each source's target in source_mix. Sources fill up in the order of their cap per unit of weight.
WITH sources AS (
    SELECT source, sum(len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')))::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM documents GROUP BY source
), levels AS (
    SELECT *, (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER filling - source_size))::DOUBLE
              / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS level
    FROM sources
    WINDOW filling AS (ORDER BY source_size / weight ROWS UNBOUNDED PRECEDING)
)
SELECT source, source_size, least(weight * max(level) OVER (), 2 * source_size) AS target FROM levels
