"""Tests that compare approximations with exact results and predictions with held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playtally.maintenance.samples import build_samples
from playtally.models import (
    audience,
    forecast,
    genre_suggestions,
    queries,
    rhythm,
    week_profile,
)
from playtally.sources.dataset import Dataset
from tests.comparing import connect_duckdb
from tests.tables import make_df, game, sample, sorted_rows


@pytest.fixture(scope="module")
def large(spark, data_dir) -> Dataset:
    return Dataset(spark, str(data_dir / "sf0.1"))


@pytest.fixture(scope="module")
def medium(spark, data_dir) -> Dataset:
    return Dataset(spark, str(data_dir / "sf0.01"))


@pytest.fixture(params=["generated", "awkward"])
def folder(request, medium, awkward_dir) -> str:
    return medium.folder if request.param == "generated" else awkward_dir


def table(folder: str, name: str) -> pd.DataFrame:
    return connect_duckdb(folder).table(name).df()


def samples_with_genres(folder: str) -> pd.DataFrame:
    return table(folder, "player_samples").merge(table(folder, "game_genres").dropna())


def profiles(folder: str) -> pd.DataFrame:
    samples = table(folder, "player_samples")
    return samples.pivot_table("player_count", "game_id", "sample_hour").dropna()


def test_approx_active_games_is_close_to_exact_counts(spark, folder):
    active_samples = samples_with_genres(folder).query("player_count > 0")
    expected = {}
    for grain, freq in {"day": "D", "week": "W", "month": "M"}.items():
        period_starts = active_samples.sample_date.dt.to_period(
            freq
        ).dt.start_time.dt.date
        for (genre, start), game_count in (
            active_samples.groupby(["genre", period_starts]).game_id.nunique().items()
        ):
            expected[genre, grain, start] = game_count
    result = sorted_rows(queries.approx_active_games(spark, folder))
    assert [row[:3] for row in result] == sorted(expected)
    assert all(
        abs(row[3] - expected[row[:3]]) <= 0.05 * expected[row[:3]] for row in result
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    groups = dict(
        list(samples_with_genres(folder).groupby(["genre", "sample_hour"]).player_count)
    )
    result = sorted_rows(queries.approx_player_quantiles(spark, folder))
    assert [row[:2] for row in result] == sorted(groups)
    for genre, hour, sample_count, max_players, *estimates in result:
        counts = groups[genre, hour].to_numpy()
        assert (sample_count, max_players) == (len(counts), counts.max())
        assert estimates == sorted(estimates) and set(estimates) <= set(counts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (counts < estimate).mean() <= quantile + 0.005
            assert (counts <= estimate).mean() >= quantile - 0.005


def test_week_factors_reproduce_game_and_cell_totals(spark, folder):
    samples = table(folder, "player_samples").query("player_count > 0")
    samples = samples.assign(weekday_position=samples.sample_date.dt.weekday + 1)
    result = queries.coverage_adjusted_week_profile(spark, folder).toPandas()
    samples = samples.merge(result, how="outer").astype({"player_count": float})
    by_game = samples.groupby("game_id")
    level = by_game.player_count.transform("sum") / by_game.factor.transform("sum")
    cells = samples.assign(fitted=level * samples.factor).groupby(
        ["weekday_position", "sample_hour"]
    )
    assert np.allclose(cells.fitted.sum(), cells.player_count.sum(), rtol=1e-9)
    assert np.allclose(cells.avg_players.first(), cells.player_count.mean())
    assert (cells.samples.first() == cells.size()).all()
    assert result.factor.mean() == pytest.approx(1)


def test_week_factors_with_weakly_linked_chain_and_disconnected_components(spark):
    chain = [
        (1, 0, 10**9),
        (1, 1, 10**6),
        (2, 1, 1),
        (2, 2, 3),
        (3, 2, 10**9),
        (3, 3, 10**9),
    ]
    disconnected = [(4, 50, 1), (4, 51, 3), (5, 100, 77), (5, 101, 0)]
    samples_df = make_df(
        spark, "player_samples", [sample(*row) for row in chain + disconnected]
    )
    factors = [
        row[-1]
        for row in sorted_rows(week_profile.fit_adjusted_week_profile(samples_df))
    ]
    chain_factors = np.array([1000, 1, 3, 3]) * 4 / 1007
    assert factors == pytest.approx([*chain_factors, 0.5, 1.5, 1], rel=1e-9)


def test_similar_games_approximate_exact_nearest_neighbours(spark, large):
    varying_profiles = profiles(large.folder).loc[
        lambda pdf: pdf.min(axis=1) < pdf.max(axis=1)
    ]
    exact_similarity = np.corrcoef(varying_profiles)
    np.fill_diagonal(exact_similarity, -np.inf)
    result = queries.similar_games_by_rhythm(spark, large.folder).toPandas()
    result = result.sort_values(["game_id", "place"])
    assert result.game_id.tolist() == np.repeat(varying_profiles.index, 5).tolist()
    pairs = tuple(
        varying_profiles.index.get_indexer(result[column])
        for column in ("game_id", "other_game_id")
    )
    assert np.allclose(result.similarity, exact_similarity[pairs], atol=1e-9)
    assert (
        result.similarity >= -np.sort(-exact_similarity)[:, :5].ravel() - 0.01
    ).mean() >= 0.95


def test_clusters_are_compact_and_converged(spark, medium):
    hourly_means = profiles(medium.folder).loc[lambda pdf: pdf.sum(axis=1) > 0]
    normalised = hourly_means.div(hourly_means.sum(axis=1), axis=0)
    result = queries.cluster_games_by_rhythm(spark, medium.folder).toPandas()
    result = result.set_index("game_id").sort_index()
    assert result.peak_hour.to_dict() == hourly_means.idxmax(axis=1).to_dict()
    assert set(result.cluster_no) == {0, 1, 2, 3}

    centroids = normalised.groupby(result.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(normalised.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        result.distance, distances[np.arange(len(result)), result.cluster_no]
    )
    assert (distances.argmin(axis=1) == result.cluster_no).mean() >= 0.98
    assert (result.distance**2).sum() <= 0.55 * (
        (normalised - normalised.mean()) ** 2
    ).to_numpy().sum()


def test_similarity_and_clustering_with_few_games(spark):
    counts = {1: range(24), 2: range(0, 48, 2), 3: [5] * 24, 4: [0] * 24, 5: range(23)}
    rows = [
        sample(n, hour, players)
        for n in counts
        for hour, players in enumerate(counts[n])
    ]
    samples_df = make_df(spark, "player_samples", rows)
    approx_one = pytest.approx(1)
    assert sorted_rows(rhythm.find_similar_games(samples_df)) == [
        (1, 1, 2, approx_one),
        (2, 1, 1, approx_one),
    ]
    clustered_df, centroids_df = rhythm.cluster_games(samples_df)
    assert sorted_rows(clustered_df, "game_id", "peak_hour", "distance") == [
        (1, 23, 0),
        (2, 23, 0),
        (3, 0, 0),
    ]
    assert sorted_rows(centroids_df, "games") == [(1,), (2,)]


def test_forecasts_beat_mean_baseline_without_test_week_leakage(spark, medium):
    samples = table(medium.folder, "player_samples")
    cutoff = samples.sample_date.max() - pd.Timedelta(days=7)
    train_counts = (
        samples[samples.sample_date <= cutoff].groupby("game_id").player_count
    )
    train_means = train_counts.mean()[train_counts.size() >= 168]
    result_df = queries.forecast_hourly_players(spark, medium.folder)
    result = result_df.toPandas()
    assert (
        len(result)
        == samples[samples.sample_date > cutoff].game_id.isin(train_means.index).sum()
    )
    model_error, baseline_error = (
        np.abs(np.log1p(predicted) - np.log1p(result.player_count)).mean()
        for predicted in (result.forecast, result.game_id.map(train_means))
    )
    assert model_error <= 0.7 * baseline_error
    metrics = forecast.score(forecast.backtest(medium.samples)).first()
    assert tuple(metrics) == pytest.approx((len(result), model_error, baseline_error))

    perturbed_count = F.when(F.col("sample_date") > cutoff.date(), -5).otherwise(
        F.col("player_count")
    )
    perturbed_result_df = forecast.backtest(
        medium.samples.withColumn("player_count", perturbed_count)
    )
    columns = ("game_id", "sample_date", "sample_hour", "forecast")
    assert sorted_rows(perturbed_result_df, *columns) == sorted_rows(
        result_df, *columns
    )


def test_forecasts_are_finite_on_edge_case_counts(spark, awkward_dir):
    forecasts = queries.forecast_hourly_players(spark, awkward_dir).toPandas().forecast
    assert len(forecasts) and np.isfinite(forecasts).all() and (forecasts >= 0).all()


def test_next_week_follows_seasonality_and_ignores_outlier(spark):
    def players_at(hour: int) -> int:
        return 10 * (1 + hour % 24) * (3 if hour // 24 % 7 >= 5 else 1) - 1

    rows = [
        sample(1, hour, 10**6 if hour == 500 else players_at(hour))
        for hour in range(3 * 168)
    ]
    samples_df = make_df(
        spark, "player_samples", [*rows, sample(2, 0, 2 * players_at(0) + 1)]
    )
    result = sorted_rows(forecast.next_week(samples_df))
    hours = range(3 * 168, 4 * 168)
    assert result[:168] == [
        sample(1, hour, pytest.approx(players_at(hour))) for hour in hours
    ]
    # Game 2's single sample sets its level; its seasonality is inferred from game 1.
    assert [row[:3] for row in result[168:]] == [
        sample(2, hour, 0)[:3] for hour in hours
    ]
    assert result[168 + 12][3] == pytest.approx(2 * players_at(12) + 1, rel=0.01)


def test_next_week_covers_every_sampled_game_and_beats_mean_baseline(spark, large):
    result = queries.forecast_next_week(spark, large.folder).toPandas()
    game_means = (
        table(large.folder, "player_samples").groupby("game_id").player_count.mean()
    )
    assert result.groupby("game_id").size().to_dict() == dict.fromkeys(
        game_means.index, 168
    )
    assert np.isfinite(result.forecast).all()
    holdout = result.merge(build_samples(large.counts, large.games).toPandas())
    model_error, baseline_error = (
        np.abs(np.log1p(predicted) - np.log1p(holdout.player_count.clip(0))).mean()
        for predicted in (holdout.forecast, holdout.game_id.map(game_means))
    )
    assert model_error < baseline_error


def test_audience_predictions_beat_mean_baseline(spark, large):
    result_df = queries.predict_audience_from_details(spark, large.folder)
    result = result_df.toPandas().set_index("game_id").sort_index()
    game_means = (
        table(large.folder, "player_samples").groupby("game_id").player_count.mean()
    )
    assert len(result) == large.games.count() and np.isfinite(result.predicted).all()
    assert np.allclose(result.actual.dropna(), np.log1p(game_means))
    rmse = np.sqrt(((result.actual - result.predicted) ** 2).mean())
    assert rmse <= 0.9 * result.actual.std(ddof=0)
    metrics = tuple(audience.score(result_df).first())
    assert metrics == pytest.approx((len(game_means), rmse, result.actual.std(ddof=0)))


def test_held_out_fold_samples_do_not_leak_into_predictions(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    in_fold = F.pmod("game_id", F.lit(3)) == 2
    perturbed_count = F.when(in_fold, 123).otherwise(F.col("player_count"))
    before, after = (
        audience.predict_audience(dataset.games, dataset.genres, samples_df)
        .orderBy("game_id")
        .toPandas()
        for samples_df in (
            dataset.samples,
            dataset.samples.withColumn("player_count", perturbed_count),
        )
    )
    assert before.fold.tolist() == (before.game_id % 3).tolist()
    is_unchanged = np.isclose(before.predicted, after.predicted, rtol=0, atol=1e-9)
    assert is_unchanged.tolist() == (before.fold == 2).tolist()


def test_suggested_genres_beat_most_frequent_baseline(spark, large):
    result_df = queries.suggest_missing_genres(spark, large.folder)
    result = result_df.toPandas()
    genres = table(large.folder, "game_genres").dropna()
    true_labels = set(zip(genres.game_id, genres.genre))
    labelled = result[result.is_labelled]
    assert len(result) == large.games.count() and result.suggested_genre.notna().all()
    assert set(labelled.game_id) == set(genres.game_id)
    assert result[~result.is_labelled].is_hit.isna().all()
    hits = [
        pair in true_labels for pair in zip(labelled.game_id, labelled.suggested_genre)
    ]
    assert labelled.is_hit.tolist() == hits
    baseline_hit_rate = genres.genre.value_counts().max() / len(labelled)
    assert np.mean(hits) >= baseline_hit_rate + 0.05
    metrics = tuple(genre_suggestions.score(result_df, large.genres).first())
    assert metrics == pytest.approx((len(hits), np.mean(hits), baseline_hit_rate))


def test_held_out_fold_genres_do_not_leak_into_suggestions(medium):
    perturbed_genre = F.when(F.col("game_id") % 3 == 0, "Altered").otherwise(
        F.col("genre")
    )
    before_df, after_df = (
        genre_suggestions.suggest_genres(medium.games, genres_df, medium.samples).where(
            "fold = 0"
        )
        for genres_df in (
            medium.genres,
            medium.genres.withColumn("genre", perturbed_genre),
        )
    )
    columns = ("game_id", "suggested_genre")
    assert sorted_rows(before_df, *columns) == sorted_rows(after_df, *columns)


def test_models_with_a_single_training_game(spark):
    input_dfs = (
        make_df(
            spark, "game_information", [game(3), game(4, developer="D", price="5.00")]
        ),
        make_df(spark, "game_genres", [(1, 3, "X"), (2, 4, None)]),
        make_df(spark, "player_samples", [sample(3, 0, 9)]),
    )
    assert sorted_rows(genre_suggestions.suggest_genres(*input_dfs)) == [
        (3, 0, True, None, False),
        (4, 1, False, "X", None),
    ]
    log_audience = pytest.approx(np.log(10))
    assert sorted_rows(audience.predict_audience(*input_dfs)) == [
        (3, 0, log_audience, 0),
        (4, 1, None, log_audience),
    ]
