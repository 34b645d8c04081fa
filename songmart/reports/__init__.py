"""Read-only analyses of sales, customers, the catalog and playlists."""
