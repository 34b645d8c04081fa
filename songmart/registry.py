"""Registry of the jobs available from the command line, grouped by topic."""

from collections.abc import Callable

from songmart.jobs import (
    catalog_merges,
    catalog_release,
    dashboard,
    deliveries,
    dimensions,
    etl,
    fact_loads,
    incremental,
    maintenance,
    mart,
    repair,
    staging,
)
from songmart.models import (
    forecast,
    genres,
    recommendations,
    retention,
    segments,
    themes,
)
from songmart.quality import audit, duplicates, links, profile, reconciliation, releases
from songmart.reports import (
    analysis,
    baskets,
    catalog,
    charts,
    customers,
    estimates,
    legacy,
    playlists,
    rollups,
    staff,
)
from songmart.streaming import albums, ingest, totals, trending

Topics = dict[str, tuple[Callable, ...]]

TOPICS: Topics = {
    "Load CSV files": (
        etl.etl_full_run,
        staging.load_staging,
        staging.load_with_quarantine,
        staging.load_customer_files,
        staging.load_invoice_files,
    ),
    "Build the star schema": (
        mart.build_star_mart,
        mart.publish_analysis_views,
        mart.publish_to_catalog,
        mart.query_mart,
        dimensions.dim_albums,
        dimensions.dim_artist,
        dimensions.dim_customers,
        dimensions.dim_employees,
        dimensions.dim_track_genre,
        dimensions.dim_tracks,
        dimensions.dim_genres,
        dimensions.dim_addresses,
        dimensions.dim_time,
        dimensions.dim_date,
        dimensions.fact_sales,
    ),
    "Change a published mart": (
        incremental.etl_incremental_run,
        catalog_release.mart_catalog_update,
        repair.mart_repair,
    ),
    "Keep single tables current": (
        catalog_merges.albums_scd1_merge,
        catalog_merges.artists_scd0_merge,
        deliveries.customers_scd0_deliveries,
        deliveries.employees_scd1_deliveries,
        deliveries.addresses_scd0_deliveries,
        deliveries.calendar_scd0_deliveries,
        deliveries.tracks_genres_scd0_deliveries,
        fact_loads.append_new_sales,
        fact_loads.load_years,
        maintenance.compact_table,
        maintenance.superseded_folders,
    ),
    "Check the data": (
        profile.staging_profile,
        profile.null_token_report,
        profile.text_length_report,
        duplicates.duplicate_report,
        links.fk_coverage,
        links.fact_dropped_lines,
        reconciliation.invoice_total_reconciliation,
        audit.mart_key_audit,
        audit.dump_key_audit,
        releases.release_changes,
    ),
    "Views and dashboard": (
        analysis.genre_track_sales_stats,
        analysis.employee_performance_stats,
        analysis.customer_engagement_stats,
        analysis.composer_performance_stats,
        analysis.genre_yearly_revenue_stats,
        dashboard.dashboard_refresh,
        dashboard.dashboard_from_mart,
        charts.top_genres,
        charts.top_composers,
        charts.purchase_range,
        charts.genre_year_pivot,
    ),
    "Reconcile with the legacy dashboards": (
        legacy.legacy_inflation_report,
        legacy.fact_sales_as_written,
        legacy.genre_track_sales_as_written,
        legacy.employee_performance_as_written,
        legacy.customer_engagement_as_written,
        legacy.composer_performance_as_written,
        legacy.genre_yearly_revenue_as_written,
    ),
    "Sales": (
        rollups.additive_cube,
        rollups.additive_rollup,
        rollups.calendar_rollup,
        rollups.sales_by_hour,
        rollups.billing_place_rollup,
        rollups.genre_monthly_trend,
        staff.manager_team_revenue,
        baskets.tracks_bought_together,
        baskets.frequent_genre_sets,
        estimates.approx_invoice_quantiles,
        forecast.genre_sales_forecast,
    ),
    "Catalog": (
        catalog.artist_album_revenue,
        catalog.top_tracks_per_genre_year,
        catalog.whole_album_purchases,
        catalog.unsold_tracks,
        estimates.approx_heavy_tracks,
        genres.track_genre_prediction,
    ),
    "Customers": (
        customers.customer_favorite_genre,
        customers.customer_cohort_retention,
        customers.customer_rfm_scores,
        estimates.approx_distinct_buyers,
        estimates.approx_similar_customers,
        segments.customer_segments,
        retention.customer_return_score,
        recommendations.track_recommendations,
    ),
    "Playlists": (
        playlists.playlist_profile,
        playlists.playlist_reach_vs_sales,
        playlists.playlist_overlap,
        playlists.playlist_families,
        playlists.track_playlist_rank,
        recommendations.playlist_continuation,
        themes.playlist_themes,
    ),
}


def index_jobs_by_name(topics: Topics) -> dict[str, Callable]:
    """Return the jobs of all `topics`, keyed by function name."""
    return {job.__name__: job for jobs in topics.values() for job in jobs}


JOBS = index_jobs_by_name(TOPICS)
