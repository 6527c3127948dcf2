"""Near-duplicate document detection using MinHash (Broder, 1997) with LSH banding.

Candidates pass three filters of increasing cost and precision: a shared band, agreement between
full signatures, and the exact Jaccard similarity of the shingle sets. Only texts that pass the
second filter are reread and shuffled.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyreel.llm.batches import map_rows
from tallyreel.llm.components import connected_components, with_components
from tallyreel.llm.documents import doc_id, select_id_and_text, join_doc_results
from tallyreel.llm.linking import link_within_groups
from tallyreel.operators.joins import join_lookup
from tallyreel.operators.ordering import top_rows_per_group
from tallyreel.workspace import materialize_checkpoint, materialize_parquet

# Maximum probability that the signature filter rejects a pair exactly at the threshold.
_SIGNATURE_FALSE_NEGATIVE_RATE = 1e-6

# Signatures are much smaller than texts, so one task can compare several blocks of them.
_SIGNATURE_TILE_BLOCKS = 8

_SHINGLE_BATCH_SIZE = 256
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold, LSH parameters and block sizes for near-duplicate detection.

    Two texts of similarity ``s`` share no band with probability ``(1 - s**band_rows)**n_bands``:
    two in a million at the default threshold. Each task compares the texts of at most two blocks,
    each limited to roughly ``block_documents`` documents and ``block_shingles`` shingles.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    n_bands: int = 48
    band_rows: int = 5
    seed: int = 1
    block_documents: int = 256
    block_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1, not {self.threshold}."
            )

    def shingles(self, text: str) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles.

        Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
        ``shingle_words`` words produces a single shingle containing all of them.
        """
        words = text.encode().lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return hashes
        width = min(self.shingle_words, len(words))
        shingles = np.zeros(len(words) - width + 1, np.uint64)
        for offset in range(width):
            shingles += hashes[offset : offset + shingles.size]
            shingles *= _ODD_MULTIPLIER
        shingles.sort()
        return shingles[np.append(True, shingles[1:] != shingles[:-1])]

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum of each multiply-add hash function over the shingles."""
        multipliers, offsets = self._hash_functions
        keys = (shingles >> np.uint64(32)).astype(np.uint32)
        min_hashes = np.full(multipliers.size, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, keys.size, _SHINGLE_BATCH_SIZE):
            hashes = np.multiply.outer(
                keys[start : start + _SHINGLE_BATCH_SIZE], multipliers
            )
            hashes += offsets
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return min_hashes

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        bands = min_hashes.reshape(self.n_bands, self.band_rows) * self._band_factors
        return bands.sum(axis=1).view(np.int64)

    @cached_property
    def min_agreement(self) -> int:
        """Minimum number of MinHash values two signatures must share to remain candidates."""
        n = self.n_bands * self.band_rows
        similarity = self.threshold
        pmf = (
            float(math.comb(n, k) * similarity**k * (1 - similarity) ** (n - k))
            for k in range(n + 1)
        )
        return next(
            k
            for k, cdf in enumerate(accumulate(pmf))
            if cdf > _SIGNATURE_FALSE_NEGATIVE_RATE
        )

    def signature_test(self, signatures: Sequence[bytes]) -> Callable:
        """Build a link predicate that checks signatures against ``min_agreement``.

        Signatures store only the low byte of each MinHash value; collisions can only add matches.
        """
        matrix = np.frombuffer(b"".join(signatures), np.uint8).reshape(
            len(signatures), -1
        )
        return (
            lambda index, candidates: (matrix[candidates] == matrix[index]).sum(axis=1)
            >= self.min_agreement
        )

    def exact_test(self, texts: Sequence[str]) -> Callable:
        """Build a link predicate that checks exact Jaccard similarity using integer arithmetic.

        Only shingles that occur in at least two texts are scanned to compute intersections.
        """
        shingle_sets = [self.shingles(text) for text in texts]
        sizes = np.array([shingles.size for shingles in shingle_sets])
        _, shingle_ids, counts = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        is_shared = counts[shingle_ids] > 1
        shingle_ids, doc_indices = (
            shingle_ids[is_shared],
            np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared],
        )
        offsets = np.searchsorted(doc_indices, np.arange(len(shingle_sets) + 1))
        numerator, denominator = self.threshold.as_integer_ratio()

        def is_similar(index: int, candidates: np.ndarray) -> np.ndarray:
            in_doc = np.zeros(counts.size, bool)
            in_doc[shingle_ids[offsets[index] : offsets[index + 1]]] = True
            overlap = np.bincount(
                doc_indices[in_doc[shingle_ids]], minlength=len(shingle_sets)
            )[candidates]
            return (overlap > 0) & (
                denominator * overlap
                >= numerator * (sizes[index] + sizes[candidates] - overlap)
            )

        return is_similar

    @cached_property
    def _hash_functions(self) -> tuple[np.ndarray, np.ndarray]:
        shape = (2, self.n_bands * self.band_rows)
        multipliers, offsets = np.random.default_rng(self.seed).integers(
            0, 2**32, shape, np.uint32
        )
        return multipliers | np.uint32(1), offsets

    @cached_property
    def _band_factors(self) -> np.ndarray:
        shape = (self.n_bands, self.band_rows)
        return np.random.default_rng([self.seed, 1]).integers(
            0, 2**64, shape, np.uint64
        )


DEFAULT_MINHASH_CONFIG = MinHashConfig()


def cluster_near_duplicates(
    docs: DataFrame, config: MinHashConfig = DEFAULT_MINHASH_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Documents are linked if the Jaccard similarity of their shingle sets meets the threshold.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.

    Texts that are null or contain no words have no shingles and are never linked. Rows with a null
    id are never linked either; they are kept and have no component. Rows that share an id are
    treated as one document with the links of all their texts, and each row gets its result.
    """
    texts = select_id_and_text(docs)
    sketches = materialize_parquet(_compute_sketches(texts, config), "minhash-sketches")
    unique_sketches, duplicate_edges = _deduplicate_shingle_sets(sketches)
    buckets = _build_lsh_buckets(unique_sketches, config)
    candidate_edges = link_within_groups(
        buckets, config.signature_test, _SIGNATURE_TILE_BLOCKS
    )
    clusters = _get_cluster_members(
        connected_components(candidate_edges), unique_sketches, config
    )
    members = join_lookup(texts.toDF("node", "payload"), clusters, ["node"])
    edges = link_within_groups(members, config.exact_test).union(duplicate_edges)
    shingle_counts = sketches.select("doc_id", "n_shingles")
    components = with_components(shingle_counts, "doc_id", connected_components(edges))
    return components.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = DEFAULT_MINHASH_CONFIG
) -> DataFrame:
    """Return the rows that :func:`cluster_near_duplicates` marks as kept.

    If several rows share an id, only the one whose text sorts first is returned.
    """
    decisions = cluster_near_duplicates(docs, config).groupBy("doc_id", "kept").count()
    duplicates = materialize_checkpoint(
        decisions.filter(~F.col("kept") | (F.col("count") > 1))
    )
    joined = join_doc_results(docs, duplicates, doc_id=doc_id())
    deduplicated = joined.filter(F.col("kept").isNull()).select("doc")
    if not duplicates.filter("kept").isEmpty():
        duplicate_id_rows = joined.filter("kept").select("doc_id", "doc.text", "doc")
        deduplicated = deduplicated.union(
            top_rows_per_group(duplicate_id_rows, ["doc_id"], 1, ["text"]).select("doc")
        )
    return deduplicated.select("doc.*")


def _compute_sketches(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    def sketch_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for document_id, text in rows:
            shingles = config.shingles(text)
            min_hashes = config.minima(shingles)
            digest = xxhash.xxh3_128_digest(shingles)
            signature = min_hashes.astype(np.uint8).tobytes()
            yield document_id, shingles.size, digest, config.band_keys(
                min_hashes
            ), signature

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>, signature binary"
    return map_rows(texts, sketch_rows, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct shingle set, and edges linking its duplicates to it."""
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    digest_groups = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"),
        F.min_by("row", "doc_id").alias("first_row"),
        F.count("*").alias("n_copies"),
    )
    duplicate_groups = materialize_checkpoint(
        digest_groups.filter(F.col("n_copies") > 1)
    )
    joined = join_lookup(valid_sketches, duplicate_groups, ["digest"], "left")
    is_first = F.coalesce("first_row", "row") == F.col("row")
    return joined.filter(is_first), joined.filter(~is_first).select(
        "doc_id", "first_id"
    )


def _build_lsh_buckets(sketches: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return the signatures in each non-singleton bucket, deduplicating buckets by membership."""
    entries = sketches.select("row", F.explode("buckets").alias("group"))
    buckets = entries.groupBy("group").agg(
        F.count("*").alias("n_members"),
        F.bit_xor(F.xxhash64("row")).alias("membership"),
    )
    by_membership = buckets.filter(F.col("n_members") > 1).groupBy(
        "membership", "n_members"
    )
    unique_buckets = by_membership.agg(F.min("group").alias("group")).select(
        "group",
        "n_members",
        F.ceil(F.col("n_members") / config.block_documents).alias("n_blocks"),
    )
    signatures = sketches.select("row", "doc_id", "signature").toDF(
        "row", "node", "payload"
    )
    return join_lookup(entries, materialize_checkpoint(unique_buckets), ["group"]).join(
        signatures, "row"
    )


def _get_cluster_members(
    components: DataFrame, sketches: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Map each candidate to its cluster, so its text is shuffled once instead of once per pair."""
    group = F.col("root").alias("group")
    nodes = components.select(
        F.explode(F.array("node", "root")).alias("node"), group
    ).distinct()
    shingle_counts = sketches.select(F.col("doc_id").alias("node"), "n_shingles")
    n_blocks = F.greatest(
        F.count("*") / config.block_documents,
        F.sum("n_shingles") / config.block_shingles,
    )
    clusters = nodes.join(shingle_counts, "node").groupBy("group")
    cluster_sizes = clusters.agg(
        F.count("*").alias("n_members"), F.ceil(n_blocks).alias("n_blocks")
    )
    return materialize_checkpoint(
        join_lookup(nodes, materialize_checkpoint(cluster_sizes), ["group"])
    )
