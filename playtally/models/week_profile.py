"""Weekly player activity profile, adjusted for which games were sampled at each hour.

A plain mean per weekday and hour jumps whenever a large game misses a poll. Instead, each count is
modelled as its game's baseline times the factor of its *cell*, one of the 168 hours of the week,
such that fitted and observed sums agree for every game and cell (a two-way Poisson model).

Given the factors, each baseline has a closed form, which leaves 168 unknowns regardless of the
number of games. Newton's method solves for them in a few iterations. Each iteration aggregates the
games into two 168 x 168 matrices, which are the only data collected to the driver.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import clock
from playtally.functions.clock import HOURS_PER_DAY, HOURS_PER_WEEK
from playtally.reports.rollups import aggregate_samples
from playtally.runtime import checkpoint_to_shared_folder

TOLERANCE = 1e-6
MAX_PASSES = 200
GAMES_PER_CHUNK = 10_000


def fit_adjusted_week_profile(samples: DataFrame) -> DataFrame:
    """Return the sample count, unadjusted mean and fitted ``factor`` per weekday and hour.

    Only positive player counts are used. Factors are normalized to a mean of 1 within each
    connected component of cells, where two cells are adjacent if they share a game.
    """
    positive_samples = samples.where(F.col("player_count") > 0).withColumn(
        "weekday_position", clock.weekday_position("sample_date")
    )
    cell = (F.col("weekday_position") - 1) * HOURS_PER_DAY + F.col("sample_hour")
    cell_totals = aggregate_samples(
        positive_samples.withColumn("cell", cell).repartition("game_id"),
        "game_id",
        "cell",
    )
    games = cell_totals.groupBy("game_id").agg(
        F.collect_list(F.struct("cell", "samples", "total_players")).alias("cells")
    )
    factors = _fit_factors(checkpoint_to_shared_folder(games.select("cells")))
    return aggregate_samples(
        positive_samples, "weekday_position", "sample_hour"
    ).select(
        "weekday_position",
        "sample_hour",
        "samples",
        "avg_players",
        F.lit(factors)[cell].alias("factor"),
    )


def _fit_factors(games: DataFrame) -> np.ndarray:
    log_factors = np.zeros(HOURS_PER_WEEK)
    coupling, residuals = _compute_newton_terms(games, log_factors)
    adjacency = coupling > 0
    connected = _transitive_closure(adjacency)
    # Factors are only identifiable up to scale, so fix one reference cell per connected component.
    # It absorbs the rounding errors of all other cells, so pick the one with the most players.
    players = coupling.sum(axis=0) + residuals
    is_free = np.where(connected, players, -1).argmax(axis=1) != np.arange(
        HOURS_PER_WEEK
    )
    for _ in range(MAX_PASSES):
        np.fill_diagonal(coupling, 0)
        hessian = np.diag(coupling.sum(axis=1)) - coupling
        step = np.zeros(HOURS_PER_WEEK)
        step[is_free] = np.linalg.solve(
            hessian[np.ix_(is_free, is_free)], residuals[is_free]
        )
        # This damping guarantees progress without a line search (Sun and Tran-Dinh, 2019).
        max_step_diff = np.abs(step[:, None] - step)[adjacency].max(initial=0)
        log_factors += step * (
            np.log1p(max_step_diff) / max_step_diff if max_step_diff else 1
        )
        if max_step_diff < TOLERANCE:
            factors = np.exp(
                log_factors - np.where(connected, log_factors, -np.inf).max(axis=1)
            )
            return factors * connected.sum(axis=1) / (connected @ factors)
        coupling, residuals = _compute_newton_terms(games, log_factors)
    raise ArithmeticError(f"The week profile did not converge in {MAX_PASSES} passes.")


def _transitive_closure(adjacency: np.ndarray) -> np.ndarray:
    """Return a boolean matrix marking the pairs of cells that are connected by a path."""
    connected = adjacency | np.eye(len(adjacency), dtype=bool)
    while not np.array_equal(expanded := connected @ connected, connected):
        connected = expanded
    return connected


def _compute_newton_terms(
    games: DataFrame, log_factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell coupling matrix and each cell's residual (observed minus fitted players)."""
    num_cells = HOURS_PER_WEEK
    chunk_size = GAMES_PER_CHUNK

    def accumulate_terms(batches):
        terms = np.zeros((2, num_cells, num_cells))
        for chunk in (
            b["cells"][i : i + chunk_size]
            for b in batches
            for i in range(0, len(b), chunk_size)
        ):
            cell_idx, samples, players = (
                field.to_numpy() for field in chunk.flatten().flatten()
            )
            game_idx = np.repeat(np.arange(len(chunk)), chunk.value_lengths())
            observed = np.zeros((len(chunk), num_cells))
            observed[game_idx, cell_idx] = players
            log_weights = np.full((len(chunk), num_cells), -np.inf)
            log_weights[game_idx, cell_idx] = np.log(samples) + log_factors[cell_idx]
            shares = np.exp(log_weights - log_weights.max(axis=1, keepdims=True))
            shares /= shares.sum(axis=1, keepdims=True)
            fitted = shares * observed.sum(axis=1, keepdims=True)
            terms += [fitted.T @ shares, observed.T @ shares]
        (positions,) = terms.ravel().nonzero()
        yield pa.record_batch({"position": positions, "term": terms.ravel()[positions]})

    partial_sums = games.mapInArrow(accumulate_terms, "position bigint, term double")
    sums = partial_sums.groupBy("position").agg(F.sum("term").alias("term")).toArrow()
    terms = np.zeros((2, num_cells, num_cells))
    terms.flat[sums["position"].to_numpy()] = sums["term"].to_numpy()
    coupling, flows = terms
    # Sum the pairwise net flows so that rounding errors from very large games cancel out.
    return coupling, (flows - flows.T).sum(axis=1)
