-- Each source's size and target. With the sources in the order in which they reach their caps,
-- the words per weight are the most that capping some first ones leaves for the others.
WITH sizes AS (
    SELECT source, sum(coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0)) AS size
    FROM documents
    GROUP BY source
), weighed AS (
    SELECT *, (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight FROM sizes
), levels AS (
    SELECT *,
        (sum(size) OVER () - 3 * (sum(size) OVER earlier - size))
        / (sum(weight) OVER () - (sum(weight) OVER earlier - weight)) AS per_weight
    FROM weighed
    WINDOW earlier AS (ORDER BY size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT source, size::BIGINT AS source_size, least(weight * max(per_weight) OVER (), 3 * size) AS target
FROM levels
