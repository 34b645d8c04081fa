"""Estimates stay within their error bounds, and models beat simple baselines on held-out data."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from songmart.models.forecast import genre_sales_forecast
from songmart.models.genres import track_genre_prediction
from songmart.models.recommendations import playlist_continuation, track_recommendations
from songmart.models.retention import customer_return_score
from songmart.models.segments import customer_segments
from songmart.models.themes import playlist_themes
from songmart.reports.estimates import (
    QUANTILES,
    approx_distinct_buyers,
    approx_invoice_quantiles,
)
from songmart.sql_specs import load_sql_spec
from tests.support.odd_shop import make_edge_case_tables
from tests.support.shops import rows_of, write_export
from tests.support.sql import run_sql

SALES_SQL = load_sql_spec("sales")


def tracks_by_owner(rows, owner_col: str) -> dict[int, set[int]]:
    tracks = defaultdict(set)
    for row in rows:
        tracks[row[owner_col]].add(row["track_id"])
    return tracks


def popularity_baseline_hits(train: dict[int, set], holdout: dict[int, set]) -> int:
    """Count holdout hits from recommending each owner the ten most popular tracks they lack."""
    owner_counts = Counter(track for tracks in train.values() for track in tracks)
    popular = sorted(owner_counts, key=lambda track: (-owner_counts[track], track))
    return sum(
        len(
            holdout[owner].intersection(
                [track for track in popular if track not in tracks][:10]
            )
        )
        for owner, tracks in train.items()
    )


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


@pytest.mark.parametrize("shop", ["training_dir", "odd_dir"])
def test_approx_distinct_buyers_is_within_tolerance(request, spark, shop):
    data_dir = request.getfixturevalue(shop)
    exact_sql = f"""
        SELECT genre_id, year, count(*) AS sale_count, count(DISTINCT customer_id) AS buyers
        FROM ({SALES_SQL}) WHERE genre_id IS NOT NULL AND year IS NOT NULL
        GROUP BY genre_id, ROLLUP (year)"""
    estimates = {
        row[:2]: row for row in approx_distinct_buyers(spark, data_dir).collect()
    }
    for expected in run_sql(exact_sql, data_dir):
        estimate = estimates.pop((expected["genre_id"], expected["year"]))
        assert estimate.sale_count == expected["sale_count"]
        assert estimate.buyers == pytest.approx(expected["buyers"], rel=0.03, abs=1)
    assert not estimates


@pytest.mark.parametrize("shop", ["training_dir", "odd_dir"])
def test_approx_quantiles_are_within_rank_tolerance(request, spark, shop):
    data_dir = request.getfixturevalue(shop)
    totals = defaultdict(list)
    for row in run_sql(
        "SELECT DISTINCT * FROM invoices WHERE total IS NOT NULL", data_dir
    ):
        totals[row["billing_country"]].append(row["total"])
    for row in approx_invoice_quantiles(spark, data_dir).collect():
        values = totals.pop(row.billing_country)
        assert row.invoice_count == len(values)
        for name, quantile in QUANTILES.items():
            assert row[name] in values
            assert sum(value < row[name] for value in values) <= (
                quantile + 0.005
            ) * len(values)
            assert sum(value <= row[name] for value in values) >= (
                quantile - 0.005
            ) * len(values)
    assert not totals


def test_recommendations_beat_popularity_baseline(spark, training_dir):
    train = tracks_by_owner(
        run_sql(f"FROM ({SALES_SQL}) WHERE year < 2025", training_dir), "customer_id"
    )
    holdout = tracks_by_owner(
        run_sql(f"FROM ({SALES_SQL}) WHERE year >= 2025", training_dir), "customer_id"
    )
    recommended = tracks_by_owner(
        track_recommendations(spark, training_dir).collect(), "customer_id"
    )
    assert recommended.keys() == train.keys()
    assert all(len(recommended[customer] - train[customer]) == 10 for customer in train)
    hits = sum(len(recommended[customer] & holdout[customer]) for customer in train)
    assert hits >= 1.25 * popularity_baseline_hits(train, holdout)


def test_playlist_continuation_recovers_held_out_tracks(spark, training_dir, tmp_path):
    entries = run_sql(f"{load_sql_spec('playlist_entries')} ORDER BY ALL", training_dir)
    random.Random(1).shuffle(entries)
    holdout_rows = entries[: len(entries) // 5]
    train_rows = entries[len(entries) // 5 :]
    catalog = {
        name: pq.read_table(f"{training_dir}/{name}.parquet").to_pylist()
        for name in ("playlists", "tracks", "genres")
    }
    data_dir = write_export(tmp_path, playlist_tracks=train_rows, **catalog)
    recommended = tracks_by_owner(
        playlist_continuation(spark, data_dir).collect(), "playlist_id"
    )
    train = tracks_by_owner(train_rows, "playlist_id")
    holdout = tracks_by_owner(holdout_rows, "playlist_id")
    assert all(len(recommended[playlist] - train[playlist]) == 10 for playlist in train)
    hits = sum(len(recommended[playlist] & holdout[playlist]) for playlist in train)
    assert hits >= 1.5 * popularity_baseline_hits(train, holdout)


def test_customer_segments_are_compact_and_converged(spark, training_dir):
    sales = pd.DataFrame(
        run_sql(f"FROM ({SALES_SQL}) WHERE genre_id IS NOT NULL", training_dir)
    )
    profiles = pd.crosstab(sales.customer_id, sales.genre_id, normalize="index")
    assignments = (
        customer_segments(spark, training_dir)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    assert (
        assignments.sale_count.to_dict() == sales.customer_id.value_counts().to_dict()
    )
    centroids = profiles.groupby(assignments.segment).mean()
    assert list(centroids.index) == list(range(8))
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(assignments)), assignments.segment]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_distances.sum()
        <= 0.7 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_forecast_beats_seasonal_naive_baseline(spark, training_dir):
    sale_months_sql = f"SELECT genre_id, year, month(invoice_date) FROM ({SALES_SQL})"
    counts = Counter(
        tuple(row.values()) for row in run_sql(sale_months_sql, training_dir)
    )
    error = naive_error = 0
    for genre, month_start, forecast, actual in genre_sales_forecast(
        spark, training_dir
    ).collect():
        assert actual == counts[genre, 2025, month_start.month] and forecast >= 0
        error += abs(forecast - actual)
        naive_error += abs(counts[genre, 2024, month_start.month] - actual)
    assert error <= 0.95 * naive_error


@pytest.mark.parametrize(
    "since", [datetime.min, datetime(2024, 7, 1), datetime(2024, 10, 1)]
)
def test_return_scores_rank_well_and_are_calibrated(
    spark, training_dir, tmp_path, since
):
    names = ("invoices", "invoice_lines", "shop_customers", "tracks")
    tables = {
        name: pq.read_table(f"{training_dir}/{name}.parquet").to_pylist()
        for name in names
    }
    recent = [
        row
        for row in tables["invoices"]
        if (row["invoice_date"] or datetime.min) >= since
    ]
    data_dir = write_export(tmp_path, **tables | {"invoices": recent})
    history_sql = f"""
        SELECT customer_id, max(invoice_date) FILTER (year < 2025) AS latest,
            bool_or(year = 2025) AS came_back
        FROM ({SALES_SQL}) GROUP BY customer_id HAVING latest IS NOT NULL"""
    scores = customer_return_score(spark, data_dir).toPandas()
    merged = scores.merge(pd.DataFrame(run_sql(history_sql, data_dir)), how="outer")
    assert (merged.returned == merged.came_back).all() and merged.score.between(
        0, 1
    ).all()
    recency_auc = area_under_curve(merged.latest, merged.returned)
    assert area_under_curve(merged.score, merged.returned) >= recency_auc - 0.03
    assert ((merged.score - merged.returned) ** 2).mean() < merged.returned.var(ddof=0)


@pytest.mark.parametrize(
    "model", [track_recommendations, genre_sales_forecast, customer_return_score]
)
def test_holdout_year_does_not_leak_into_predictions(spark, odd_dir, tmp_path, model):
    tables = make_edge_case_tables()
    tables["invoices"] = [
        row
        for row in tables["invoices"]
        if (row["invoice_date"] or datetime.max).year < 2025
    ]
    with_holdout, without_holdout = (
        rows_of(model(spark, data_dir).drop("actual", "returned"))
        for data_dir in (odd_dir, write_export(tmp_path, **tables))
    )
    assert with_holdout == without_holdout != []


def test_genre_predictions_meet_accuracy_threshold(spark, training_dir):
    predictions = track_genre_prediction(spark, training_dir).toPandas()
    labelled = predictions.dropna(subset="known_genre_id")
    assert (
        predictions.track_id.is_unique and predictions.predicted_genre_id.notna().all()
    )
    assert (labelled.predicted_genre_id == labelled.known_genre_id).mean() >= 0.75


@pytest.mark.parametrize("own_genre", [1, 2, None])
def test_track_genre_does_not_leak_into_its_own_prediction(spark, tmp_path, own_genre):
    albums_and_genres = [(1, own_genre), (1, 1), (1, 2), (None, 2), (None, 1)]
    tracks = [
        {"track_id": track_id, "album_id": album, "genre_id": genre}
        for track_id, (album, genre) in enumerate(albums_and_genres)
    ]
    data_dir = write_export(
        tmp_path, tracks=tracks, genres=[{"genre_id": 1}, {"genre_id": 2}]
    )
    assert rows_of(track_genre_prediction(spark, data_dir))[0] == (0, own_genre, 1)


def test_playlist_themes_recover_underlying_genre_mixtures(spark, tmp_path):
    rng = random.Random(1)
    names = ["Folk", "Blues", "House", "Techno"]
    data_dir = write_export(
        tmp_path,
        genres=[
            {"genre_id": genre_id, "genre_name": name}
            for genre_id, name in enumerate(names)
        ],
        tracks=[{"track_id": track, "genre_id": track // 25} for track in range(100)],
        playlists=[{"playlist_id": playlist} for playlist in range(60)],
        playlist_tracks=[
            {"playlist_id": playlist, "track_id": 50 * (playlist % 2) + track}
            for playlist in range(60)
            for track in rng.sample(range(50), 20)
        ],
    )
    mixtures = playlist_themes(spark, data_dir, themes=2).toPandas()
    assert mixtures.groupby("playlist_id").weight.sum().to_numpy() == pytest.approx(
        np.ones(60)
    )
    dominant_themes = mixtures[mixtures.weight > 0.8]
    assert len(dominant_themes) == 60
    for playlist, name in zip(dominant_themes.playlist_id, dominant_themes.theme_name):
        assert set(name.split(" + ")) == set(names[2:] if playlist % 2 else names[:2])


@pytest.mark.parametrize(
    "model",
    [
        approx_distinct_buyers,
        approx_invoice_quantiles,
        track_recommendations,
        playlist_continuation,
        customer_segments,
        genre_sales_forecast,
        customer_return_score,
        track_genre_prediction,
        playlist_themes,
    ],
)
def test_edge_case_and_empty_inputs_produce_same_schema(
    spark, odd_dir, empty_dir, model
):
    edge_case_df = model(spark, odd_dir)
    empty_df = model(spark, empty_dir)
    assert edge_case_df.collect() and not empty_df.collect()
    assert edge_case_df.dtypes == empty_df.dtypes
