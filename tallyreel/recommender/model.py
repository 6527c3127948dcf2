"""A trained factor model: a table of vectors that can be saved, loaded and joined to."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyreel.functions.numeric import dot_product
from tallyreel.operators.joins import fits_broadcast, join_lookup, filter_by_keys
from tallyreel.operators.ordering import last_row_per_group
from tallyreel.recommender.ranking import find_similar_movies, recommend
from tallyreel.recommender.settings import AlsSettings
from tallyreel.sources.stored import KeyedTable, VersionedTable
from tallyreel.workspace import materialize_checkpoint


@dataclass(frozen=True)
class FactorModel:
    """``vectors`` has the columns ``side`` (user or movie), ``id``, ``n_ratings``, ``factors``."""

    vectors: DataFrame
    settings: AlsSettings

    @property
    def users(self) -> DataFrame:
        """``user_id``, ``n_ratings`` and ``factors`` of every user with training ratings."""
        return self._keyed("user")

    @property
    def movies(self) -> DataFrame:
        """``movie_id``, ``n_ratings`` and ``factors`` of every movie with training ratings."""
        return self._keyed("movie")

    def side(self, side: str) -> DataFrame:
        """Return the user rows or the movie rows of :attr:`vectors`."""
        return self.vectors.filter(F.col("side") == side)

    def n_ratings(self) -> int:
        """Return the number of ratings the model was trained on."""
        return self.movies.agg(F.zeroifnull(F.sum("n_ratings"))).first()[0]

    def for_users(self, users: DataFrame | Sequence[int]) -> "FactorModel":
        """Filter the model to the given users, keeping all movies, to make scoring cheaper."""
        if isinstance(users, DataFrame):
            users = users.select(F.col("user_id").alias("id"))
        user_vectors = filter_by_keys(self.side("user"), users, "id")
        return FactorModel(user_vectors.unionByName(self.side("movie")), self.settings)

    def predict(
        self,
        df: DataFrame,
        keep_unknown: bool = False,
        user_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Add the unclipped ``prediction`` and any ``user_columns`` from :attr:`users`.

        Rows with an unknown user or movie are dropped, or get null if ``keep_unknown`` is set.
        """
        how = "left" if keep_unknown else "inner"
        users = self.users.select(
            "user_id", *user_columns, F.col("factors").alias("_user")
        )
        movies = self.movies.select("movie_id", F.col("factors").alias("_movie"))
        joined = join_lookup(
            join_lookup(df, users, ["user_id"], how), movies, ["movie_id"], how
        )
        prediction = dot_product("_user", "_movie", self.settings.rank)
        return joined.select(*df.columns, *user_columns, prediction.alias("prediction"))

    def batch_predictor(self) -> Callable[[DataFrame], DataFrame]:
        """Return a :meth:`predict` function for repeated batches, checking the model size once.

        A side that is too large to broadcast is filtered to each batch's ids before the join.
        """
        vectors_by_key = {
            f"{side}_id": self._keyed(side).select(
                f"{side}_id", F.col("factors").alias(f"_{side}")
            )
            for side in ("user", "movie")
        }
        can_broadcast = {
            key: fits_broadcast(vectors) for key, vectors in vectors_by_key.items()
        }

        def predict(df: DataFrame) -> DataFrame:
            joined = df
            for key, vectors in vectors_by_key.items():
                if can_broadcast[key]:
                    joined = joined.join(F.broadcast(vectors), key)
                else:
                    batch_vectors = materialize_checkpoint(
                        filter_by_keys(vectors, df, key)
                    )
                    joined = join_lookup(joined, batch_vectors, [key])
            prediction = dot_product("_user", "_movie", self.settings.rank)
            return joined.select(*df.columns, prediction.alias("prediction"))

        return predict

    def similar_movies(self, k: int = 10) -> DataFrame:
        """Return each movie's ``k`` nearest neighbours by cosine similarity."""
        return find_similar_movies(self.movies, k)

    def recommend(self, k: int = 5, seen: DataFrame | None = None) -> DataFrame:
        """Return each user's top ``k`` movies, excluding the user-movie pairs in ``seen``."""
        return recommend(self.users, self.movies, k, seen)

    def described(self) -> DataFrame:
        """Return the vectors as they are stored, with the settings as column metadata."""
        return self.vectors.withMetadata("factors", asdict(self.settings))

    def save(self, path: str, mark: int | None = None) -> "FactorModel":
        """Save the vectors and settings in one write; return a model backed by the saved table."""
        table = VersionedTable(self.vectors.sparkSession, path)
        return FactorModel(table.replace(self.described(), mark), self.settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        vectors = open_model_table(spark, path).read().drop("batch_id")
        return cls(vectors, AlsSettings(**vectors.schema["factors"].metadata))

    def _keyed(self, side: str) -> DataFrame:
        return self.side(side).select(
            F.col("id").alias(f"{side}_id"), "n_ratings", "factors"
        )


def open_model_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a saved model's table, which keeps the vector with the highest ``batch_id`` per key."""
    key = ["side", "id"]
    return KeyedTable(
        spark, path, key, partial(last_row_per_group, by=key, order=["batch_id"])
    )
