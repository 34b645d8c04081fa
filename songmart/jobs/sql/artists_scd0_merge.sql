WITH kept AS (
    SELECT DISTINCT artist_id, artist_name, false AS is_new FROM artists
    UNION ALL
    SELECT artist_id, artist_name, true FROM catalog_updates
    WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artists)
    QUALIFY row_number() OVER (
        PARTITION BY artist_id ORDER BY changed_at NULLS FIRST, update_id) = 1
)
SELECT *, (
    SELECT count(DISTINCT update_id) FROM catalog_updates u
    WHERE u.artist_id = kept.artist_id AND u.artist_name IS DISTINCT FROM kept.artist_name
) AS ignored_updates
FROM kept
