"""Matrix factorisation by alternating least squares (ALS), implemented on DataFrames.

The model follows Zhou et al. (2008), as MLlib's does: no bias terms, regularisation weighted by
rating count, and user factors initialised to random unit vectors. MLlib is not used because it
supports only 32-bit ids, shuffles all ratings of a movie to one task, does not expose the state
between iterations and rereads the ratings for every model.

Ratings are partitioned into user blocks once and never shuffled again. In each iteration:

1. Every block receives the factors of its movies and solves for its users.
2. It computes partial normal equations for those movies: one row per movie, however often rated
   (for a rarely rated movie, the row holds its raters' factors instead, which are smaller).
3. If the catalogue's equations fit in task memory, each task pre-aggregates across its blocks.
4. The partial equations are shuffled by movie, summed and solved.

A user with too many movies for one block is split across several and solved like a movie.
Blocks are checkpointed and each iteration truncates its lineage, so a lost executor costs at most
the current iteration.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyreel.limits import FAN_IN, max_tasks
from tallyreel.operators.joins import join_lookup
from tallyreel.operators.ratings import filter_valid_ratings
from tallyreel.recommender.blocks import (
    RatingBlocks,
    SharedVectors,
    map_buckets,
    rating_blocks,
)
from tallyreel.recommender.model import FactorModel
from tallyreel.recommender.settings import DEFAULT_SETTINGS, AlsSettings
from tallyreel.recommender.steps import (
    EQUATION_SCHEMA,
    ERROR_SCHEMA,
    VECTOR_SCHEMA,
    Steps,
    ModelVariant,
    mentioned_movies,
)
from tallyreel.workspace import materialize_checkpoint


def fit(ratings: DataFrame, settings: AlsSettings = DEFAULT_SETTINGS) -> FactorModel:
    """Fit user and movie factors on the valid ratings, without deduplicating them.

    The result depends only on the ratings and settings, not on partitioning or cluster size.
    """
    steps = Steps((variant_of(settings),))
    with rating_blocks(ratings, steps) as blocks:
        return fit_blocks(blocks, settings)


def fit_blocks(
    blocks: RatingBlocks, settings: AlsSettings, held_out_folds: Collection[int] = ()
) -> FactorModel:
    """Fit a model like :func:`fit`, on ratings already packed into blocks."""
    trainer = AlsTrainer(blocks, Steps((variant_of(settings),), tuple(held_out_folds)))
    final_state = next(islice(trainer.iterations(), settings.max_iter - 1, None))
    return FactorModel(
        materialize_checkpoint(trainer.all_vectors(final_state)), settings
    )


def fold_in(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Solve for the factors of each user in ``ratings``, holding the movie factors fixed.

    Ratings of movies missing from the model are ignored. The schema matches
    :attr:`FactorModel.users`.
    """
    steps = Steps((variant_of(model.settings),))
    with rating_blocks(ratings, steps) as blocks:
        trainer = AlsTrainer(blocks, steps)
        vectors = trainer.all_vectors(trainer.start_from(model))
        return materialize_checkpoint(FactorModel(vectors, model.settings).users)


def fit_incremental(model: FactorModel, ratings: DataFrame) -> FactorModel:
    """Return the new and updated vectors, given the complete ``ratings`` of some users.

    New movies are solved first, using user factors estimated from the known movies. The users are
    then solved again from all their ratings, so that no rating is ignored.
    """

    def with_side(side: str, vectors: DataFrame) -> DataFrame:
        return vectors.select(F.lit(side), "*").toDF(
            "side", "id", "n_ratings", "factors"
        )

    users = fold_in(model, ratings)
    known_ids = model.movies.select("movie_id")
    unmatched = materialize_checkpoint(
        join_lookup(filter_valid_ratings(ratings), known_ids, ["movie_id"], "left_anti")
    )
    if unmatched.isEmpty():
        return FactorModel(with_side("user", users), model.settings)
    raters = unmatched.select("user_id").distinct().join(users, "user_id", "left")
    imputed = {
        "n_ratings": F.lit(1),
        "factors": F.coalesce("factors", _mean_movie_factors(model)),
    }
    # The loss is symmetric in users and movies, so movies are folded in by swapping the roles.
    swapped_model = FactorModel(
        with_side("movie", raters.withColumns(imputed)), model.settings
    )
    swapped_ratings = filter_valid_ratings(unmatched).toDF(
        "movie_id", "user_id", "rating"
    )
    movies = with_side("movie", fold_in(swapped_model, swapped_ratings))
    users = fold_in(
        FactorModel(model.side("movie").unionByName(movies), model.settings), ratings
    )
    return FactorModel(with_side("user", users).unionByName(movies), model.settings)


def _mean_movie_factors(model: FactorModel) -> Column:
    """Return the mean movie vector, weighted by rating count, for users with no known movies."""
    rank = model.settings.rank
    weight = F.col("n_ratings")
    means = (F.sum(F.col("factors")[i] * weight) / F.sum(weight) for i in range(rank))
    factors = [
        rank**-0.5 if mean is None else mean
        for mean in model.movies.agg(*means).first()
    ]
    return F.lit(factors).cast("array<float>")


def variant_of(settings: AlsSettings) -> ModelVariant:
    """Return the model variant; settings that differ only in ``max_iter`` share a variant."""
    return ModelVariant(settings.rank, settings.reg_param, settings.seed)


@dataclass(frozen=True)
class AlsTrainer:
    """Trains the variants of ``steps`` on ``blocks``."""

    blocks: RatingBlocks
    steps: Steps

    def iterations(self, retained: Collection[int] = ()) -> Iterator[SharedVectors]:
        """Yield the state after each iteration indefinitely, starting from random factors.

        A state is released once the next is ready, unless its 1-based iteration is in ``retained``.
        """
        state = self._share(self._solve(self.movie_equations()))
        for iteration in count(1):
            yield state
            previous = state
            state = self._share(self._solve(self.movie_equations(state)))
            if iteration not in retained:
                previous.release()

    def movie_equations(self, state: SharedVectors | None = None) -> DataFrame:
        """Compute the movies' partial normal equations from ``state``, or from random factors."""
        if self.blocks.can_total(self.steps):
            apply = self.blocks.apply_per_task if state is None else state.in_tasks
            sum_equations = partial(
                self.steps.movie_totals, n_movies=self.blocks.n_movies
            )
            return apply(sum_equations, EQUATION_SCHEMA)
        if state is None:
            return self.blocks.apply(self.steps.first_movie_equations, EQUATION_SCHEMA)
        return state.in_blocks(self.steps.movie_equations, EQUATION_SCHEMA)

    def start_from(self, model: FactorModel) -> SharedVectors:
        """Initialise the state of a single variant from a trained model's movie factors."""
        movie_blocks = self.blocks.apply(mentioned_movies, "id bigint, block int")
        routing_table = movie_blocks.groupBy("id").agg(
            F.collect_list("block").alias("blocks")
        )
        movies = model.vectors.filter(F.col("side") == "movie")
        upcast_movies = movies.withColumn(
            "factors", F.col("factors").cast("array<double>")
        )
        return self._share(routing_table.join(upcast_movies, "id"))

    def all_vectors(self, state: SharedVectors) -> DataFrame:
        """Build the :class:`FactorModel` vector table for a single-variant training run."""
        users = state.in_blocks(self.steps.user_vectors, VECTOR_SCHEMA)
        vectors = users.unionByName(state.vectors, allowMissingColumns=True)
        trained = vectors.filter(F.col("n_ratings") > 0)
        return trained.select(
            "side", "id", "n_ratings", F.col("factors").cast("array<float>")
        )

    def errors(self, stops: Collection[int]) -> DataFrame:
        """Train and return :meth:`errors_at` for each ``iteration`` in ``stops``."""
        error_dfs = [
            self.errors_at(state).withColumn(
                "iteration", F.lit(iteration).cast("bigint")
            )
            for iteration, state in enumerate(
                islice(self.iterations(stops), max(stops)), start=1
            )
            if iteration in stops
        ]
        return reduce(DataFrame.unionByName, error_dfs)

    def errors_at(self, state: SharedVectors) -> DataFrame:
        """Return each block's error sums, grouped by ``variant`` and ``is_held_out``.

        ``n`` counts the ratings, excluding held-out ones whose user or movie was not seen in
        training. ``squared_length`` sums the squared norms of both vectors over the same ratings.
        """
        return state.in_blocks(self.steps.error_sums, ERROR_SCHEMA)

    def _solve(self, partials: DataFrame) -> DataFrame:
        """Tree-aggregate each id's partial equations, at most ``FAN_IN`` at a time, and solve."""
        n_buckets = self.blocks.n_equation_buckets(self.steps)
        layout = n_buckets, min(n_buckets, max_tasks(partials.sparkSession))
        fan_in = blocks_per_group = FAN_IN.of(partials.sparkSession)
        while blocks_per_group < self.blocks.n_blocks:
            key = ["id", F.floor(F.array_min("blocks") / blocks_per_group)]
            partials = map_buckets(
                partials, key, *layout, self.steps.add_equations, EQUATION_SCHEMA
            )
            blocks_per_group *= fan_in
        return map_buckets(partials, ["id"], *layout, self.steps.solve, VECTOR_SCHEMA)

    def _share(self, movies: DataFrame) -> SharedVectors:
        state = self.blocks.share(movies)
        if not self.blocks.n_split_users:
            return state
        partials = state.in_blocks(self.steps.split_user_equations, EQUATION_SCHEMA)
        users = self._solve(partials)
        combined = self.blocks.share(
            state.vectors.unionByName(users, allowMissingColumns=True)
        )
        state.release()
        return combined
