-- A set grows by one higher genre at a time, and keeps one row per basket that holds it.
WITH RECURSIVE baskets AS (
    SELECT DISTINCT invoice_id, genre_id FROM (${sales}) WHERE genre_id IS NOT NULL
), held(invoice_id, ids) AS (
    SELECT DISTINCT invoice_id, []::BIGINT[] FROM baskets
    UNION ALL
    SELECT invoice_id, list_append(ids, genre_id)
    FROM held JOIN baskets USING (invoice_id)
    WHERE coalesce(genre_id > ids[-1], true)
    QUALIFY count(*) OVER (PARTITION BY ids, genre_id)
        >= greatest(10, (SELECT count(DISTINCT invoice_id) FROM baskets) / 200)
)
SELECT array_to_string(ids, ',') AS genre_ids, len(ids) AS set_size, count(*) AS basket_count
FROM held
WHERE len(ids) > 0
GROUP BY ids
