"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

The grammar is fixed. Training on labelled documents learns additional corpus-specific slurs (words
and stems) and a logistic regression that maps a text's clause weights to a probability.
"""

import math
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyreel.llm.abuse_grammar import Symbol
from tallyreel.llm.abuse_lexicon import (
    SEED_SLURS,
    STEM_WILDCARD,
    Clause,
    Lexicon,
    lexicon_of,
)
from tallyreel.llm.batches import make_batched_udf, map_rows
from tallyreel.llm.documents import doc_id, select_id_and_text, text_or_empty
from tallyreel.operators.ordering import top_rows_per_group
from tallyreel.workspace import materialize_parquet

TOXICITY_THRESHOLD = 0.7

# The untrained model's decision boundary: a base total clause weight plus an increment per word.
# A single isolated slur never crosses it, while a direct threat outweighs thousands of benign words.
_EVEN_WEIGHT, _EVEN_WEIGHT_PER_WORD = 1.2, 0.004
_PRIOR_WEIGHTS = (0.0, 5.0, 0.0, 2.0)

# Log-odds at which a toxic example counts as explained. Set high so rarer slurs are also learned.
_MARGIN = 4.0

_STEM_LENGTHS = range(4, 9)

# A candidate term needs a minimum frequency in toxic documents and a minimum lift over clean ones.
# It is learned if it reduces the log loss by at least the minimum gain.
_MIN_USES, _MIN_LIFT, _MIN_GAIN = 3, 4.0, 3.0

_SCORE_SCHEMA = (
    "struct<score: double, "
    "clauses: array<struct<start: bigint, end: bigint, weight: double, offence: string>>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Text-only toxicity classifier. Works untrained; :func:`fit_toxicity` fits it to a corpus."""

    slurs: frozenset[str] = frozenset(SEED_SLURS)
    weights: tuple[float, ...] = _PRIOR_WEIGHTS

    def parse(self, text: str) -> tuple[list[Clause], tuple[float, ...]]:
        """Return the abusive clauses in a text and the features derived from them."""
        clauses = list(lexicon_of(self.slurs).clauses(text))
        targeted_weights = (
            clause.weight for clause in clauses if clause.offence is not Symbol.INSULT
        )
        total_weight = sum(clause.weight for clause in clauses)
        return clauses, _compute_features(
            total_weight, len(text.split()), max(targeted_weights, default=0.0)
        )

    def assess(self, text: str) -> tuple[float, list[tuple]]:
        clauses, features = self.parse(text)
        score = _sigmoid(np.dot(self.weights, features)) if clauses else 0.0
        return score, [(*clause[:3], clause.offence.name.lower()) for clause in clauses]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    known_slurs: Iterable[str] = SEED_SLURS,
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` of the ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Training extends ``known_slurs``, which are lowercase words or stems ending in ``*``.

    Examples are sampled by a hash of their ids. Null ids and invalid labels are ignored, an id with
    conflicting labels is treated as toxic, and identical texts are deduplicated. Returns the
    untrained model unless both classes are present.
    """
    seed_slurs = frozenset(known_slurs)
    examples = materialize_parquet(
        _build_training_examples(docs, labels, max_examples), "toxicity-examples"
    )
    if examples.select("toxic").distinct().count() < 2:
        return ToxicityModel(seed_slurs)
    model = ToxicityModel(seed_slurs | _learn_slurs(examples, seed_slurs))

    def extract_features(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((toxic, model.parse(text)[1]) for toxic, text in rows)

    feature_rows = map_rows(
        examples, extract_features, "toxic int, features array<double>"
    ).collect()
    toxic, features = map(np.array, zip(*sorted(feature_rows)))
    return replace(model, weights=_fit_weights(features, toxic))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a toxicity ``score`` from 0 to 1 and the matched ``clauses`` for each row.

    Each clause has ``start`` and ``end`` character offsets, a ``weight`` and its most severe
    ``offence``. Text with no matches, including null or empty text, scores 0. Rows are scored
    independently, regardless of their ids, without a shuffle.
    """

    def score_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((document_id, model.assess(text)) for document_id, text in rows)

    scored = map_rows(
        select_id_and_text(docs),
        score_rows,
        f"doc_id bigint, assessment {_SCORE_SCHEMA}",
    )
    return scored.select("doc_id", "assessment.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``. Null and empty texts score 0."""
    score_udf = make_batched_udf(lambda text: model.assess(text)[0], "double")
    return docs.filter(score_udf(text_or_empty()) < threshold)


def _compute_features(total_weight, n_words, max_targeted_weight) -> tuple:
    """Return the intercept, log abuse density, log total weight and maximum targeted clause weight.

    Accepts scalars or arrays. The 0.25 smoothing term avoids log(0) for clean texts.
    """
    log_weight = np.log(total_weight + 0.25)
    log_density = log_weight - np.log(_EVEN_WEIGHT + _EVEN_WEIGHT_PER_WORD * n_words)
    return 1.0, log_density, log_weight, max_targeted_weight


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    non_null_labels = labels.select(doc_id(), F.col("toxic").cast("int")).dropna()
    doc_labels = (
        non_null_labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(_any_toxic())
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_docs = select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    deduplicated = top_rows_per_group(labelled_docs, ["doc_id"], 1, ["text"])
    return deduplicated.groupBy("text").agg(_any_toxic()).select("toxic", "text")


def _any_toxic() -> Column:
    return F.max("toxic").alias("toxic")


def _find_candidate_terms(examples: DataFrame) -> frozenset[str]:
    """Return the words and stems that are strongly overrepresented in toxic documents."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0))
    occurrences = examples.select("toxic", F.explode(words).alias("word"))
    counts = occurrences.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    )
    counts = materialize_parquet(counts, "toxicity-words")
    total_toxic, total_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return frozenset()
    stems = (
        F.when(
            F.length("word") >= n,
            F.concat(F.substring("word", 1, n), F.lit(STEM_WILDCARD)),
        )
        for n in _STEM_LENGTHS
    )
    terms = counts.select(
        "toxic", "clean", F.explode(F.array("word", *stems)).alias("term")
    )
    term_counts = (
        terms.dropna()
        .groupBy("term")
        .sum("toxic", "clean")
        .toDF("term", "toxic", "clean")
    )
    lift = F.col("toxic") / total_toxic / ((F.col("clean") + 0.5) / total_clean)
    candidates = term_counts.filter((F.col("toxic") >= _MIN_USES) & (lift >= _MIN_LIFT))
    return frozenset(row.term for row in candidates.select("term").collect())


def _learn_slurs(examples: DataFrame, known_slurs: frozenset[str]) -> set[str]:
    """Learn slurs from all examples, then iterate on unexplained ones until no more are found.

    Near-duplicates of one long document can dominate the toxic word counts and suppress the lift of
    slurs in other documents. Excluding the duplicates once they are explained exposes those slurs.
    """
    learned = _select_slurs_greedily(
        examples, _find_candidate_terms(examples), known_slurs
    )
    while True:
        slurs = known_slurs | learned
        new_slurs = _select_slurs_greedily(
            examples,
            _find_candidate_terms(_drop_explained_examples(examples, slurs)),
            slurs,
        )
        if not new_slurs:
            return learned
        learned |= new_slurs


def _drop_explained_examples(examples: DataFrame, slurs: frozenset[str]) -> DataFrame:
    def filter_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        slur_words = lexicon_of(slurs).slur_words
        for toxic, text in rows:
            if (
                not toxic
                or _prior_log_odds(len(slur_words(text)), len(text.split())) < _MARGIN
            ):
                yield toxic, text

    return map_rows(examples, filter_rows, "toxic int, text string")


def _prior_log_odds(n_slurs, n_words):
    _, log_density, _, _ = _compute_features(n_slurs, n_words, 0)
    return _PRIOR_WEIGHTS[1] * log_density


def _build_inverted_index(
    examples: DataFrame, terms: frozenset[str]
) -> tuple[np.ndarray, np.ndarray, dict[str, array]]:
    """Return each example's label and word count, and postings for the words matching ``terms``.

    A posting list is a flat array of (example index, count) pairs, at eight bytes per pair.
    """

    def count_words(rows: Iterator[tuple]) -> Iterator[tuple]:
        lexicon = Lexicon(terms)
        for toxic, text in rows:
            word_counts = Counter(lexicon.slur_words(text))
            yield toxic, len(text.split()), " ".join(word_counts), list(
                word_counts.values()
            )

    schema = "toxic int, n_words bigint, words string, counts array<int>"
    matches = map_rows(examples, count_words, schema).toArrow()
    postings = defaultdict(lambda: array("i"))
    for index, (words, counts) in enumerate(zip(matches["words"], matches["counts"])):
        for word, count in zip(
            words.as_py().split(), counts.values.to_numpy().tolist()
        ):
            postings[word].extend((index, count))
    return (
        matches["toxic"].to_numpy() == 1,
        matches["n_words"].to_numpy(),
        dict(postings),
    )


def _select_slurs_greedily(
    examples: DataFrame, candidates: frozenset[str], known_slurs: frozenset[str]
) -> set[str]:
    """Run greedy forward selection, adding the candidate that reduces the loss most at each step.

    A word that is merely correlated with toxic documents, such as one shared by near-duplicates,
    has no gain once the actual slurs in those documents are known.
    """
    if candidates <= known_slurs:
        return set()
    is_toxic, n_words, postings = _build_inverted_index(
        examples, candidates | known_slurs
    )
    lexicon = Lexicon(candidates | known_slurs)
    words_by_term = defaultdict(list)
    for word in postings:
        for term in lexicon.terms_for(word):
            words_by_term[term].append(word)
    slur_counts = np.zeros(len(n_words))

    def loss(indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
        log_odds = _prior_log_odds(counts, n_words[indices])
        return np.logaddexp(
            0, np.where(is_toxic[indices], _MARGIN - log_odds, log_odds)
        )

    def count_new_matches(term: str) -> tuple[np.ndarray, np.ndarray]:
        pairs = np.frombuffer(
            b"".join(postings.get(word, b"") for word in words_by_term[term]), "i"
        )
        indices, inverse = np.unique(pairs[::2], return_inverse=True)
        return indices, np.bincount(inverse, pairs[1::2])

    def compute_gains(term: str) -> tuple[float, float]:
        """Return the loss reduction on toxic examples (gross gain) and on all examples (net gain).

        Excludes the most improved document so that no single document can make a term a slur.
        """
        indices, counts = count_new_matches(term)
        gains = np.sort(
            loss(indices, slur_counts[indices])
            - loss(indices, slur_counts[indices] + counts)
        )
        gross_gain = gains[gains > 0][:-1].sum()
        return gross_gain, gross_gain + gains[gains < 0].sum()

    def add_slur(term: str) -> None:
        indices, counts = count_new_matches(term)
        slur_counts[indices] += counts
        for word in words_by_term[term]:
            postings.pop(word, None)

    for term in known_slurs:
        add_slur(term)
    # Break ties by preferring whole words over stems, then longer terms over shorter ones.
    remaining = sorted(
        candidates, key=lambda term: (term.endswith(STEM_WILDCARD), -len(term), term)
    )
    # Gross gain only decreases as slurs are added, so its last value is an upper bound on net gain.
    gain_bounds = dict.fromkeys(remaining, math.inf)
    learned = set()
    while True:
        best_term, best_gain = None, 0.0
        for term in remaining:
            if gain_bounds[term] > best_gain:
                gain_bounds[term], gain = compute_gains(term)
                if gain > best_gain:
                    best_term, best_gain = term, gain
        if best_gain < _MIN_GAIN:
            return learned
        add_slur(best_term)
        learned.add(best_term)
        remaining = [term for term in remaining if gain_bounds[term] >= _MIN_GAIN]


def _fit_weights(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression with a unit-variance Gaussian prior around the untrained weights.

    Uses Newton's method with backtracking, halving each step until the loss does not increase.
    """
    prior = np.array(_PRIOR_WEIGHTS)

    def loss(weights: np.ndarray) -> float:
        log_losses = np.logaddexp(0, (1 - 2 * labels) * (features @ weights))
        return log_losses.sum() + math.dist(weights, prior) ** 2 / 2

    weights = prior
    for _ in range(50):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + weights - prior
        hessian = (features.T * probs * (1 - probs)) @ features + np.eye(prior.size)
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(weights.tolist())


def _sigmoid(log_odds):
    return np.exp(-np.logaddexp(0, -log_odds))
