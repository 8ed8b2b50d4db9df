"""Toxicity scoring with two Kneser-Ney bigram models, one for toxic and one for non-toxic texts.

A text is scored by its per-token log-likelihood ratio. Independently estimated models would differ by chance on
every rare word, and by topic or language on every common one, masking the few informative words. Both models
therefore use one set of shared, discounted counts. An n-gram's count is split between the classes as observed only
to the extent that it clearly indicates toxicity, and otherwise according to the backoff distributions.

Bigrams back off to unigrams, and unigrams to stems, so a rare or unseen form of an insult is scored like the others.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    lit,
    pmod,
    tanh,
    when,
    xxhash64,
)

from permitlake.llm.arrays import offsets_to_group_ids, hash_pair
from permitlake.llm.tasks import (
    BroadcastHandle,
    split_batches,
    release_memory,
    is_sampled,
    apply_text_udf,
    sanitise_text,
)
from permitlake.llm.words import split_alphanumeric_words
from permitlake.operators.joins import prefilter_by_keys
from permitlake.storage.scratch import materialize

_ORDINARY, _TOXIC = 0, 1
_BOUNDARY = 0
# A word's stem is a fixed-length prefix. The stem hash forms the high bits of the word's code.
_STEM_LETTERS, _FORM_BITS = 5, 32
_NUM_FOLDS = 4
# Counts are stored per (fold, class) cell, so that any one fold can be held out when building a model.
_CELL_COLUMNS = [f"cell_{cell}" for cell in range(2 * _NUM_FOLDS)]


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity models.

    Training uses a pseudo-random sample of about `max_docs_per_class` labelled documents per class. At most the
    `max_entries` most frequent words and as many bigrams are stored; all others use the backoff. An n-gram
    indicates toxicity if its odds of occurring in toxic text exceed `min_odds_ratio` times the expected odds, by
    about `min_evidence` nats of log-likelihood.
    """

    max_docs_per_class: int = 10_000
    max_entries: int = 200_000
    discount: float = 0.75
    min_odds_ratio: float = 3.0
    min_evidence: float = 3.0


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = split_alphanumeric_words(texts)
    stems = words._replace(
        vocabulary=pc.utf8_slice_codeunits(words.vocabulary, 0, _STEM_LETTERS)
    )
    codes = (stems.vocabulary_hashes() << _FORM_BITS) | (
        words.vocabulary_hashes() % (1 << _FORM_BITS)
    )
    return words.bigrams(codes, _BOUNDARY)


def _sum_by_group(
    group_ids: np.ndarray, counts: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, class_counts, num_groups) for class_counts in counts.T]
    )


class NgramCounts(NamedTuple):
    """Continuation, context and bigram counts by fold and class. Bigrams are pairs of indices into `words`."""

    words: np.ndarray
    continuations: np.ndarray
    contexts: np.ndarray
    all_continuations: np.ndarray
    pair_contexts: np.ndarray
    pair_words: np.ndarray
    pairs: np.ndarray


class ClassModels:
    """Interpolated Kneser-Ney for both classes: `P(word | context) = direct[pair] + backoff[context] * unigram[word]`.

    Each table has one column per class, and a final row for out-of-vocabulary entries. After the rows for `words`,
    `unigram` has one row for each of their `stems`, which covers all other forms of that stem.
    """

    def __init__(
        self,
        counts: NgramCounts,
        settings: ToxicitySettings,
        held_out_fold: int | None = None,
    ) -> None:
        self._training = settings
        fold_mask = np.arange(_NUM_FOLDS) != held_out_fold
        continuations, contexts, totals, pairs = (
            table[:, fold_mask].sum(axis=1, dtype=float)
            for table in (
                counts.continuations,
                counts.contexts,
                counts.all_continuations,
                counts.pairs,
            )
        )
        self.words = pd.Index(counts.words)
        self.pairs = pd.Index(
            hash_pair(
                counts.words[counts.pair_contexts], counts.words[counts.pair_words]
            )
        )
        stem_ids, self.stems = pd.Index(counts.words >> _FORM_BITS).factorize()
        form_probs = self._form_probabilities(continuations, stem_ids)
        direct, backoff = self._level(
            continuations,
            np.zeros(len(continuations), int),
            totals,
            form_probs[stem_ids],
        )
        self.unigram = np.vstack(
            [direct + backoff * form_probs[stem_ids], backoff * form_probs]
        )
        direct, backoff = self._level(
            pairs, counts.pair_contexts, contexts, self.unigram[counts.pair_words]
        )
        self.direct = np.vstack([direct, [0, 0]])
        self.backoff = np.vstack([backoff, [1, 1]])

    def _form_probabilities(
        self, continuations: np.ndarray, stem_ids: np.ndarray
    ) -> np.ndarray:
        """Estimate the lowest order: count each stem's distinct forms and split its probability evenly among them."""
        num_stems = len(self.stems)
        word_totals = continuations.sum(axis=1, keepdims=True)
        form_counts = _sum_by_group(
            stem_ids,
            continuations / np.where(word_totals > 0, word_totals, 1),
            num_stems,
        )
        uniform = 1 / (num_stems + 1)
        direct, backoff = self._level(
            form_counts,
            np.zeros(num_stems, int),
            form_counts.sum(axis=0, keepdims=True),
            uniform,
        )
        return (np.vstack([direct, [0, 0]]) + backoff * uniform) / (
            np.bincount(stem_ids, minlength=num_stems + 1)[:, None] + 1
        )

    def _toxic_share(
        self, counts: np.ndarray, expected: np.ndarray, prior: np.ndarray
    ) -> np.ndarray:
        """Return the fraction of each shared count that is assigned to the toxic model.

        Occurrences in non-toxic texts reduce the fraction inherited from the backoff, at most down to `prior`.
        """
        odds_ratio = self._training.min_odds_ratio
        total = counts.sum(axis=1)
        observed = (counts[:, _TOXIC] + expected / 2) / (total + 0.5)
        expected = np.minimum(expected, np.maximum(observed, prior))
        tolerated = np.minimum(
            observed, odds_ratio * expected / (1 + (odds_ratio - 1) * expected)
        )
        evidence = counts[:, _TOXIC] * np.log(observed / tolerated)
        evidence += counts[:, _ORDINARY] * np.log((1 - observed) / (1 - tolerated))
        confidence = np.where(
            evidence > 0, _sigmoid(2 * (evidence - self._training.min_evidence)), 0
        )
        return confidence * observed + (1 - confidence) * expected

    def _level(
        self,
        counts: np.ndarray,
        context_ids: np.ndarray,
        totals: np.ndarray,
        lower_order_probs: np.ndarray | float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each entry's discounted probability and each context's backoff weight for one order of both models."""
        priors = (totals + 0.5) / (totals + 0.5).sum(axis=1, keepdims=True)
        joint = priors[context_ids] * lower_order_probs
        expected = np.clip(joint[:, _TOXIC] / joint.sum(axis=1), 1e-6, 1 - 1e-6)
        toxic_share = self._toxic_share(counts, expected, priors[context_ids, _TOXIC])
        discounted = np.maximum(counts.sum(axis=1) - self._training.discount, 0)
        class_counts = discounted[:, None] * np.column_stack(
            [1 - toxic_share, toxic_share]
        )
        leftover_mass = totals.sum(axis=1) - np.bincount(
            context_ids, discounted, len(totals)
        )
        backoff_mass = (
            np.maximum(leftover_mass, self._training.discount)[:, None] * priors
        )
        total_mass = backoff_mass + _sum_by_group(
            context_ids, class_counts, len(totals)
        )
        return class_counts / total_mass[context_ids], backoff_mass / total_mass

    def probabilities(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        rows = self.words.get_indexer(words)
        stem_ids = self.stems.get_indexer(words[rows < 0] >> _FORM_BITS)
        rows[rows < 0] = np.where(stem_ids < 0, -1, len(self.words) + stem_ids)
        backoff_probs = (
            self.backoff[self.words.get_indexer(contexts)] * self.unigram[rows]
        )
        return (
            self.direct[self.pairs.get_indexer(hash_pair(contexts, words))]
            + backoff_probs
        )

    def log_ratio(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxic minus non-toxic log-likelihood, per token."""
        contexts, words, offsets = _extract_bigrams(texts)
        log_likelihoods = np.add.reduceat(
            np.log(self.probabilities(contexts, words)), offsets[:-1]
        )
        return (log_likelihoods[:, _TOXIC] - log_likelihoods[:, _ORDINARY]) / np.diff(
            offsets
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A task-side loader for the class models, and the logistic calibration from log-ratio to probability."""

    models: Callable[[], ClassModels]
    slope: float
    intercept: float

    def log_ratio(self, text: Column | str) -> Column:
        load_models = self.models

        def make_scorer() -> Callable[[pa.Array], pa.Array]:
            models = load_models()
            return lambda texts: pa.array(models.log_ratio(texts))

        return apply_text_udf(make_scorer, "double", sanitise_text(text))

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic. Null or empty text is scored as one end-of-text token."""
        return 0.5 + 0.5 * tanh(
            (self.slope * self.log_ratio(text) + self.intercept) / 2
        )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_docs_per_class: int
) -> DataFrame:
    """Sample documents, deduplicate by `text` and assign a `fold`. A text is `toxic` if any of its labels is."""
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    class_sizes = dict(valid_labels.groupBy("toxic").count().collect())
    fractions = lit(
        [
            max_docs_per_class / class_sizes.get(label, 1)
            for label in (_ORDINARY, _TOXIC)
        ]
    )
    sampled = valid_labels.where(
        is_sampled(col("doc_id"), fractions[col("toxic")])
    ).distinct()
    texts = prefilter_by_keys(
        docs.select("doc_id", "text"), sampled.select("doc_id")
    ).join(sampled, "doc_id")
    deduplicated = texts.groupBy(sanitise_text("text").alias("text")).agg(
        F.max("toxic").alias("toxic")
    )
    return deduplicated.withColumn("fold", pmod(xxhash64("text"), _NUM_FOLDS))


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each bigram once per text, so a harmless phrase repeated in one toxic text is not learnt as toxic."""
    for batch in split_batches(batches):
        contexts, words, offsets = _extract_bigrams(batch["text"])
        bigrams = pd.DataFrame(
            {"context": contexts, "word": words, "row": offsets_to_group_ids(offsets)}
        ).drop_duplicates()
        bigrams["cell"] = (2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy())[
            bigrams.pop("row")
        ]
        yield pa.RecordBatch.from_pandas(
            bigrams.value_counts(sort=False).reset_index(name="n")
        )


def _collect_counts(examples: DataFrame, max_entries: int) -> NgramCounts:
    """Count n-grams in Spark and collect the most frequent ones.

    Each distinct bigram counts as one continuation, split proportionally across its (fold, class) cells.
    """
    cell_sums = (
        F.sum(when(col("cell") == i, col("n")).otherwise(0)).alias(name)
        for i, name in enumerate(_CELL_COLUMNS)
    )
    batch_counts = examples.mapInArrow(
        _count_pairs, "context bigint, word bigint, cell bigint, n bigint"
    )
    # Shuffle before aggregating: rows are already summed per batch, and far narrower than partial sums for every cell.
    grouped = batch_counts.repartition("context", "word").groupBy("context", "word")
    bigrams = materialize(grouped.agg(F.sum("n").alias("n"), *cell_sums))
    shares = (coalesce(F.sum(col(cell) / col("n")), lit(0.0)) for cell in _CELL_COLUMNS)
    continuations, contexts = (
        array(*exprs).cast("array<float>")
        for exprs in (shares, map(F.sum, _CELL_COLUMNS))
    )
    top_words = (
        bigrams.groupBy("word")
        .count()
        .orderBy(desc("count"), "word")
        .limit(max_entries)
        .select("word")
    )
    continuation_counts = bigrams.groupBy("word").agg(
        continuations.alias("continuations")
    )
    context_counts = bigrams.groupBy(col("context").alias("word")).agg(
        contexts.alias("contexts")
    )
    word_table = (
        continuation_counts.join(context_counts, "word")
        .join(top_words, "word")
        .toArrow()
        .sort_by("word")
    )
    top_bigrams = (
        bigrams.where("n > 2").orderBy(desc("n"), "context", "word").limit(max_entries)
    )
    bigram_table = top_bigrams.select(
        "context", "word", array(*_CELL_COLUMNS).cast("array<float>").alias("cells")
    ).toArrow()

    def to_count_array(column: pa.ChunkedArray) -> np.ndarray:
        return column.combine_chunks().flatten().to_numpy().reshape(-1, _NUM_FOLDS, 2)

    vocabulary = pd.Index(word_table["word"].to_numpy())
    context_ids, word_ids = (
        vocabulary.get_indexer(bigram_table[name].to_numpy())
        for name in ("context", "word")
    )
    in_vocabulary = (context_ids >= 0) & (word_ids >= 0)
    return NgramCounts(
        vocabulary.to_numpy(),
        to_count_array(word_table["continuations"]),
        to_count_array(word_table["contexts"]),
        to_count_array(bigrams.agg(continuations).toArrow()[0]),
        context_ids[in_vocabulary],
        word_ids[in_vocabulary],
        to_count_array(bigram_table["cells"])[in_vocabulary],
    )


def _compute_out_of_fold_ratios(
    examples: DataFrame, build_models: Callable[[int], ClassModels]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's log-ratio under models built with its fold held out, and its label."""

    def make_scorer() -> Callable[[pa.Array, pa.Array], pa.Array]:
        models = [build_models(fold) for fold in range(_NUM_FOLDS)]

        def log_ratio(texts: pa.Array, folds: pa.Array) -> pa.Array:
            ratios = np.empty(len(texts))
            for fold in folds.unique().to_pylist():
                in_fold = folds.to_numpy() == fold
                ratios[in_fold] = models[fold].log_ratio(texts.filter(in_fold))
            return pa.array(ratios)

        return log_ratio

    scored = examples.select(
        apply_text_udf(make_scorer, "double", col("text"), col("fold")).alias("ratio"),
        "toxic",
    )
    ordered = scored.toArrow().sort_by([("ratio", "ascending"), ("toxic", "ascending")])
    return ordered["ratio"].to_numpy(), ordered["toxic"].to_numpy()


def _calibrate(ratios: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept of a class-balanced logistic regression. The slope is never negative."""
    class_sizes = np.bincount(labels, minlength=2)
    if not class_sizes.all():
        return 0.0, float(
            np.log((class_sizes[_TOXIC] + 1) / (class_sizes[_ORDINARY] + 1))
        )
    # Very short texts can have extreme ratios. Clip them so that they do not flatten the calibration curve.
    scale = max(np.quantile(np.abs(ratios[labels == _TOXIC]), 0.75), 1e-3)
    features = np.column_stack([np.clip(ratios / scale, -1, 1), np.ones(len(ratios))])
    sample_weights = class_sizes.min() / class_sizes[labels]
    ridge = 0.01 * np.eye(2)
    coefs = np.zeros(2)
    for _ in range(50):
        predicted = _sigmoid(features @ coefs)
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features + ridge
        coefs -= np.linalg.solve(
            hessian,
            features.T @ (sample_weights * (predicted - labels)) + ridge @ coefs,
        )
    return (float(coefs[0] / scale), float(coefs[1])) if coefs[0] > 0 else (0.0, 0.0)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a toxicity model on the `docs` (`doc_id`, `text`) that have a label (`doc_id`, `toxic`).

    Scores assume equal class priors. Null ids and labels are skipped. Duplicate texts count once, as toxic if any
    copy is. If only one class has examples, every text gets the same score, based on the smoothed class
    frequencies; with no examples the score is 0.5. Other columns are ignored.
    """
    examples = materialize(_sample_examples(docs, labels, settings.max_docs_per_class))
    broadcast_counts = BroadcastHandle(
        docs.sparkSession, _collect_counts(examples, settings.max_entries)
    )
    release_memory()

    def build_models(held_out_fold: int | None = None) -> ClassModels:
        return ClassModels(broadcast_counts(), settings, held_out_fold)

    return ToxicityModel(
        build_models, *_calibrate(*_compute_out_of_fold_ratios(examples, build_models))
    )
