SELECT * FROM catalog_updates
WHERE album_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY album_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
