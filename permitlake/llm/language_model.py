"""Score texts with a hierarchical Pitman-Yor bigram model (Teh, 2006) fitted on the whole corpus.

In the Chinese restaurant process representation, each context word has a restaurant whose dishes are the words that
follow it. Each table is in turn a customer of one shared parent restaurant, whose base distribution is uniform over
the vocabulary plus one unknown word. A word's `servings` is the number of tables that have it as their dish.

Seating arrangements are drawn by blocked Gibbs sampling. Given the parent's word distribution and one Gamma variable
per restaurant, all dishes' table counts are independent; given the table counts, so are those variables. A sweep is
therefore one parallel pass over the repeated word pairs and one over the words. Predictions are averaged over the
sweeps after burn-in.

Word pairs are partitioned into *shards* and shuffled as compressed blocks. Only the fixed-size *head* is broadcast:
the most frequent words, which get short codes, and the most frequent pairs, which are scored on the map side. This
keeps either from becoming a hot key. Statistics for all other words, the *tail*, are joined to the shards that need
them.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, expr, lit

from permitlake.llm.arrays import (
    splitmix64,
    offsets_to_group_ids,
    hash_pair,
    find_run_offsets,
)
from permitlake.llm.pair_blocks import (
    PairPartitioner,
    pack_pairs,
    unpack_blocks,
    iter_unpacked_blocks,
)
from permitlake.llm.seating import TableSampler, sample_gamma
from permitlake.llm.tasks import (
    BroadcastHandle,
    split_batches,
    release_memory,
    clean_up_shuffle_files,
    sanitise_text,
)
from permitlake.llm.words import split_lowercase_words
from permitlake.operators.frames import create_literal_df
from permitlake.storage.scratch import materialize

# Words are identified by 63-bit hashes, all negative. This sentinel marks the start and end of a text.
_BOUNDARY = -1
_SIGN_BIT = np.int64(-(2**63))
_BLOCK_BYTES = 6 << 20
# Repeated pairs are a small fraction of all pairs, so each sweep task processes several shards.
_SHARDS_PER_SWEEP_TASK = 4
_PAIR_TABLES, _PARENT_TABLES, _RESTAURANT_RATE, _PARENT_WEIGHT = _DRAWS = range(4)
_SUM_COLUMNS = ("n_tokens", "n_known", "log_counts", "score")
# A word's table counts as a context (tables) and as the next word (servings), beyond the first table of each pair.
_EXTRA_COUNTS_SCHEMA = (
    "code bigint, servings bigint, extra_tables bigint, extra_servings bigint"
)
# Weights are summed as integer multiples of this unit, so the total does not depend on summation order.
_WEIGHT_UNIT = 2.0**-16

Columns = dict[str, np.ndarray]


@dataclass(frozen=True)
class PitmanYorSettings:
    """Discount and strength of the context and parent restaurants, and the numbers of burn-in and averaged sweeps.

    `head_size` limits the broadcast size, `shard_tokens` the data held by one task, and `fan_out` the number of shards
    that one shuffle step writes to. None of these three affects the result.
    """

    discount: float = 0.85
    strength: float = 10.0
    parent_discount: float = 0.5
    parent_strength: float = 100.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0
    head_size: int = 1 << 19
    shard_tokens: int = 1 << 21
    fan_out: int = 256

    def keys(self, hashes: np.ndarray, sweep: int, draw: int) -> np.ndarray:
        return splitmix64(splitmix64(hashes, self.seed), sweep * len(_DRAWS) + draw)

    def gamma(self, shape: float, sweep: int, draw: int) -> float:
        """Sample a global Gamma variate that is not keyed by any word."""
        return float(
            sample_gamma(
                np.array([shape]), self.keys(np.zeros(1, np.int64), sweep, draw)
            )[0]
        )

    @property
    def kept_sweeps(self) -> range:
        return range(self.burn_in + 1, self.burn_in + self.samples + 1)


def _encode_tokens(
    texts: pa.Array, head: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted word codes and, for each token, the indices of its context, word and text.

    Head words are encoded by rank and all other words by hash.
    """
    words = split_lowercase_words(texts)
    hashes = np.append(words.vocabulary_hashes() | _SIGN_BIT, _BOUNDARY)
    ranks = head.get_indexer(hashes)
    codes, indices = np.unique(np.where(ranks < 0, hashes, ranks), return_inverse=True)
    context_idx, word_idx, offsets = words.bigrams(indices, indices[-1])
    return codes, context_idx, word_idx, offsets_to_group_ids(offsets)


def _find_head_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the words that repeat within a block as head candidates. The boundary row holds the total token count."""
    for batch in split_batches(batches, _BLOCK_BYTES):
        words = split_lowercase_words(batch["text"])
        counts = np.bincount(words.ids)
        repeated = words._replace(vocabulary=words.vocabulary.filter(counts > 1))
        hashes = np.append(repeated.vocabulary_hashes() | _SIGN_BIT, _BOUNDARY)
        yield pa.record_batch(
            {
                "word": hashes,
                "uses": np.append(counts[counts > 1], len(words.ids) + len(batch)),
            }
        )


def _count_pairs(
    head_words: BroadcastHandle[np.ndarray],
    partitioner: PairPartitioner,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of distinct pairs with their training counts. Pairs seen only in non-training rows count zero."""
    head = pd.Index(head_words())
    for batch in split_batches(batches, _BLOCK_BYTES):
        codes, contexts, words, rows = _encode_tokens(batch["text"], head)
        packed = np.sort(
            contexts << 32
            | words << 1
            | batch["training"].to_numpy(zero_copy_only=False)[rows]
        )
        starts = find_run_offsets(packed >> 1)[:-1]
        contexts = codes[packed[starts] >> 32]
        words = codes[(packed[starts] & 0xFFFFFFFF) >> 1]
        yield from partitioner.deal(
            np.array([contexts, words, np.add.reduceat(packed & 1, starts)])
        ).to_batches()


def _sum_pair_counts(pairs: np.ndarray) -> np.ndarray:
    hashes = hash_pair(pairs[0], pairs[1])
    order = np.argsort(hashes)
    starts = find_run_offsets(hashes[order])[:-1]
    totals = pairs[:, order[starts]]
    totals[2] = np.add.reduceat(pairs[2, order], starts)
    return totals


def _merge_shard(blocks: pa.Table) -> pa.Table:
    """Merge a shard's blocks into one row: all pairs with total counts, repeated pairs, and the tail words of each."""
    release_memory()
    pairs = _sum_pair_counts(unpack_blocks(blocks["pairs"]))
    pairs = pairs[:, np.lexsort((pairs[1], pairs[0]))]
    columns = {"shard": blocks["shard"][:1]}
    for name, subset in (("pairs", pairs), ("repeated", pairs[:, pairs[2] > 1])):
        columns |= {
            name: [pack_pairs(*subset)],
            f"{name}_tail": [pd.unique(subset[:2][subset[:2] < 0])],
        }
    return pa.table(columns)


def _sum_by_word(
    contexts: np.ndarray, words: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct words in the pairs, with `values` summed by context and by next word."""
    indices, distinct = pd.factorize(np.concatenate([contexts, words]))
    return distinct, *(
        np.bincount(idx, values, len(distinct)).astype(np.int64)
        for idx in indices.reshape(2, -1)
    )


def _init_table_counts(
    head_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each word's training count, tables and servings at one table per pair. Head words are summed per task."""
    names = ["code", "count", "tables", "servings"]
    head = np.zeros((3, head_size), np.int64)
    for contexts, words, counts in (
        pairs for batch in batches for pairs in iter_unpacked_blocks(batch["pairs"])
    ):
        indices, codes = pd.factorize(np.concatenate([contexts, words]), size_hint=1)
        context_idx, word_idx = indices.reshape(2, -1)
        terms = (
            (context_idx, counts),
            (context_idx, counts > 0),
            (word_idx, counts > 0),
        )
        sums = np.array([np.bincount(*term, len(codes)) for term in terms], np.int64)
        head[:, codes[codes >= 0]] += sums[:, codes >= 0]
        yield pa.record_batch([codes[codes < 0], *sums[:, codes < 0]], names)
    seen = np.flatnonzero(head.any(axis=0))
    yield pa.record_batch([seen, *head[:, seen]], names)


@dataclass(frozen=True)
class _ParentRestaurant:
    """Parent restaurant state after a sweep. Given its totals, each word's variables depend only on its own counts."""

    model: PitmanYorSettings
    sweep: int
    outcomes: int
    rate: float
    customers: int = 0
    tables: int = 0
    weight: float = 0.0

    def seat(
        self, hashes: np.ndarray, servings: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sample each word's parent table count, discounted customer count, and weight in the word distribution."""
        make_keys = partial(self.model.keys, hashes, self.sweep)
        discount = self.model.parent_discount
        tables = TableSampler(discount).draw(
            servings, np.full(len(hashes), self.rate), make_keys(_PARENT_TABLES)
        )
        mass = servings - discount * tables
        return (
            tables,
            mass,
            (mass > 0)
            * sample_gamma(np.where(mass > 0, mass, 1), make_keys(_PARENT_WEIGHT)),
        )

    def totals(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in (
            pa.Table.from_batches(chunk)
            for chunk in iter(lambda: list(islice(batches, 32)), [])
        ):
            hashes, servings, signs = (
                words[name].to_numpy() for name in ("word", "servings", "sign")
            )
            tables, _, weights = self.seat(hashes, servings)
            terms = {
                "customers": servings,
                "tables": tables,
                "weight": np.rint(weights / _WEIGHT_UNIT).astype(int),
            }
            yield pa.record_batch(
                {name: [signs @ values] for name, values in terms.items()}
            )

    def variables(
        self, hashes: np.ndarray, tables: np.ndarray, servings: np.ndarray
    ) -> Columns:
        """Return each word's restaurant `rate`, `new_table` weight, and sampled and predictive parent probability."""
        model = self.model
        _, mass, weights = self.seat(hashes, servings)
        new_mass = model.parent_strength + model.parent_discount * self.tables
        new_weight = model.gamma(new_mass, self.sweep, _PARENT_WEIGHT)
        keys = model.keys(hashes, self.sweep, _RESTAURANT_RATE)
        variables = {
            "rate": model.discount
            * sample_gamma(model.strength / model.discount + tables, keys),
            "new_table": model.strength + model.discount * tables,
            "drawn": (weights + new_weight / self.outcomes)
            / (self.weight + new_weight),
            "predicted": (mass + new_mass / self.outcomes)
            / (model.parent_strength + self.customers),
        }
        return {
            f"{name}_{self.sweep}": values.astype(np.float32)
            for name, values in variables.items()
        }


class _SamplerState(NamedTuple):
    """Sampler state after a sweep: the parent, per-word extra counts (`_EXTRA_COUNTS_SCHEMA`), and head variables."""

    parent: _ParentRestaurant
    extras: DataFrame
    head: BroadcastHandle[Columns]


class _WordStats:
    """Per-word statistics and variables by column name, for the head words followed by one shard's tail words."""

    def __init__(
        self,
        head: Sequence[BroadcastHandle[Columns]],
        tail: pa.Table | None = None,
        parents: Sequence[_ParentRestaurant] = (),
    ) -> None:
        self._head = {
            name: values for columns in head for name, values in columns().items()
        }
        self._tail = {name: values[:0] for name, values in self._head.items()}
        if tail is not None:
            self._tail = stats = {
                name: tail[name].fill_null(0).to_numpy() for name in tail.column_names
            }
            for parent in parents:
                counts = (
                    stats[name] + stats[f"extra_{name}_{parent.sweep}"]
                    for name in ("tables", "servings")
                )
                stats |= parent.variables(stats["word"], *counts)
        self._tail_words = pd.Index(self._tail["word"])

    def rows(self, codes: np.ndarray) -> np.ndarray:
        rows = codes.copy()
        tail_idx = np.flatnonzero(codes < 0)
        rows[tail_idx] = len(self._head["word"]) + self._tail_words.get_indexer(
            codes[tail_idx]
        )
        return rows

    def __getitem__(self, name: str) -> np.ndarray:
        return np.concatenate([self._head[name], self._tail[name]])


def _sample_pair_tables(
    model: PitmanYorSettings, words: _WordStats, pairs: np.ndarray, sweep: int
) -> np.ndarray:
    """Sample each pair's table count for a sweep, conditioned on the previous sweep's variables."""
    tables = np.minimum(pairs[2], 1)
    repeated = np.flatnonzero(pairs[2] > 1)
    context_idx = words.rows(pairs[0, repeated])
    word_idx = words.rows(pairs[1, repeated])
    hashes = words["word"]
    rates = (
        words[f"rate_{sweep - 1}"][context_idx].astype(float)
        * words[f"drawn_{sweep - 1}"][word_idx]
    )
    keys = model.keys(
        hash_pair(hashes[context_idx], hashes[word_idx]), sweep, _PAIR_TABLES
    )
    tables[repeated] = TableSampler(model.discount).draw(
        pairs[2, repeated], rates, keys
    )
    return tables


def _sample_shard_tables(
    model: PitmanYorSettings, sweep: int, blocks: pa.Table, words: _WordStats
) -> pa.Table:
    pairs = unpack_blocks(blocks["repeated"])
    extra_tables = _sample_pair_tables(model, words, pairs, sweep) - 1
    codes, tables, servings = _sum_by_word(
        *pairs[:2, extra_tables > 0], extra_tables[extra_tables > 0]
    )
    base_servings = words["servings"][words.rows(codes)]
    return pa.table(
        {
            "code": codes,
            "servings": base_servings,
            "extra_tables": tables,
            "extra_servings": servings,
        }
    )


def _compute_log_probabilities(
    model: PitmanYorSettings, words: _WordStats, pairs: np.ndarray
) -> np.ndarray:
    """Return the log10 of each pair's mean predictive probability over the sweeps after burn-in."""
    contexts = words.rows(pairs[0])
    targets = words.rows(pairs[1])
    mass = 0.0
    for sweep in model.kept_sweeps:
        discounted = pairs[2] - model.discount * _sample_pair_tables(
            model, words, pairs, sweep
        )
        mass = (
            mass
            + discounted
            + words[f"new_table_{sweep}"][contexts].astype(float)
            * words[f"predicted_{sweep}"][targets]
        )
    return np.log10(mass / model.samples / (model.strength + words["count"][contexts]))


def _compute_unigram_terms(counts: np.ndarray) -> list[np.ndarray]:
    """Return each token's contribution to the first three `_SUM_COLUMNS`, given its training count."""
    return [np.ones(len(counts)), counts > 0, np.log10(counts + 1)]


def _score_head(
    head: BroadcastHandle[Columns],
    scored_pairs: BroadcastHandle[pa.Table],
    partitioner: PairPartitioner,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each text's partial sums from the broadcast head, and route its remaining pairs to their shards."""
    head_words, head_counts = itemgetter("word", "count")(head())
    head_pairs, head_scores = (column.to_numpy() for column in scored_pairs().columns)
    head_words = pd.Index(head_words)
    head_pairs = pd.Index(head_pairs)
    head_scores = np.append(head_scores, 0)
    for batch in split_batches(batches, _BLOCK_BYTES):
        codes, context_idx, word_idx, rows = _encode_tokens(batch["text"], head_words)
        contexts = codes[context_idx]
        words = codes[word_idx]
        pair_idx = np.where(
            (contexts | words) < 0, -1, head_pairs.get_indexer(contexts << 32 | words)
        )
        unigram_terms, starts = np.zeros((3, len(codes))), find_run_offsets(rows)[:-1]
        unigram_terms[:, codes >= 0] = _compute_unigram_terms(
            head_counts[codes[codes >= 0]]
        )
        sums = [np.add.reduceat(terms[word_idx], starts) for terms in unigram_terms]
        sums.append(np.add.reduceat(head_scores[pair_idx], starts))
        unmatched = np.flatnonzero(pair_idx < 0)
        unmatched = np.sort(context_idx[unmatched] << 32 | unmatched) & 0xFFFFFFFF
        blocks = partitioner.deal(
            np.array([contexts[unmatched], words[unmatched], rows[unmatched]]),
            batch["doc_id"],
        )
        # The partial sums do not depend on any shard's data, so send them to an arbitrary shard.
        head_sums = {
            "shard": [
                splitmix64(codes).sum() % min(partitioner.count, partitioner.fan_out)
            ],
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "sums": [np.concatenate(sums)],
        }
        yield from pa.concat_tables(
            [blocks, pa.table(head_sums)], promote_options="default"
        ).to_batches()


def _sum_by_document(sums: pa.Table) -> pa.Table:
    totals = sums.group_by("doc_id", use_threads=False).aggregate(
        [(name, "sum") for name in _SUM_COLUMNS]
    )
    return totals.rename_columns({f"{name}_sum": name for name in _SUM_COLUMNS})


def _sum_bucket(bucket_sums: pa.Table) -> pa.Table:
    return _sum_by_document(
        pa.table(
            {
                name: pc.list_flatten(bucket_sums[name])
                for name in ("doc_id", *_SUM_COLUMNS)
            }
        )
    )


def _score_pairs(
    model: PitmanYorSettings, words: _WordStats, pairs: np.ndarray
) -> tuple[pd.Index, np.ndarray]:
    """Return the pairs' hashes and scores, computing the scores in chunks to keep intermediate arrays small."""
    scores = [
        _compute_log_probabilities(model, words, chunk)
        for chunk in np.array_split(pairs, 3, axis=1)
    ]
    return pd.Index(hash_pair(pairs[0], pairs[1])), np.concatenate(scores)


def _sum_block_scores(
    model: PitmanYorSettings, blocks: pa.Table, words: _WordStats
) -> pa.Table:
    """Return per-document partial sums for each block routed to one shard."""
    index, scores = _score_pairs(model, words, unpack_blocks(blocks["pairs"]))
    counts = words["count"]
    head_sums, lookups = (
        blocks.filter(blocks[name].is_valid()) for name in ("sums", "uses")
    )
    parts = [
        np.empty((len(_SUM_COLUMNS), 0)),
        *(
            sums.values.to_numpy().reshape(len(_SUM_COLUMNS), -1)
            for sums in head_sums["sums"]
        ),
    ]
    for (contexts, targets, rows), doc_ids in zip(
        iter_unpacked_blocks(lookups["uses"]), lookups["doc_ids"]
    ):
        doc_scores = np.bincount(
            rows, scores[index.get_indexer(hash_pair(contexts, targets))], len(doc_ids)
        )
        tail_terms = _compute_unigram_terms(counts[words.rows(targets[targets < 0])])
        parts.append(
            [
                *(
                    np.bincount(rows[targets < 0], terms, len(doc_ids))
                    for terms in tail_terms
                ),
                doc_scores,
            ]
        )
    doc_ids = (
        pa.concat_tables([head_sums, lookups])["doc_ids"].combine_chunks().flatten()
    )
    return pa.table({"doc_id": doc_ids, **dict(zip(_SUM_COLUMNS, np.hstack(parts)))})


def _score_shard(
    model: PitmanYorSettings, n_buckets: int, blocks: pa.Table, words: _WordStats
) -> pa.Table:
    """Return one shard's per-document partial sums, as one row of arrays per `bucket` of documents."""
    sums = _sum_block_scores(model, blocks, words)
    release_memory()
    sums = _sum_by_document(sums)
    bucketed = sums.append_column(
        "bucket",
        pa.array(splitmix64(sums["doc_id"].fill_null(0).to_numpy()) % n_buckets),
    )
    grouped = bucketed.group_by("bucket", use_threads=False).aggregate(
        [(name, "list") for name in sums.column_names]
    )
    return grouped.rename_columns({f"{name}_list": name for name in sums.column_names})


class _CorpusCounts:
    """Materialized counts for a DataFrame of `text` and `training` columns: one row per pair shard and one per word."""

    def __init__(self, texts: DataFrame, model: PitmanYorSettings) -> None:
        self.model, self.spark = model, texts.sparkSession
        head, n_tokens = self._choose_head(texts)
        shard_count = max(
            self.spark.sparkContext.defaultParallelism,
            -(-n_tokens // model.shard_tokens),
        )
        self.sharding = PairPartitioner(shard_count, model.fan_out)
        head_words = BroadcastHandle(self.spark, head)
        count_pairs = partial(_count_pairs, head_words, self.sharding)
        blocks = self.sharding.deliver(
            texts.mapInArrow(count_pairs, "shard bigint, pairs binary")
        )
        schema = "shard bigint, pairs binary, pairs_tail array<bigint>, repeated binary, repeated_tail array<bigint>"
        self.shards = materialize(
            self.sharding.group(blocks, "shard").applyInArrow(_merge_shard, schema)
        )
        head_words.release()

        stat_columns = ("count", "tables", "servings")
        schema = ", ".join(f"{name} bigint" for name in ("code", *stat_columns))
        word_counts = self.shards.select("pairs").mapInArrow(
            partial(_init_table_counts, len(head)), schema
        )
        self.words = materialize(
            word_counts.groupBy("code").agg(
                *(F.sum(name).alias(name) for name in stat_columns)
            )
        )
        totals = self.words.agg(F.sum("count"), count_if(col("count") > 0)).first()
        self.train_tokens, self.vocabulary = (total or 0 for total in totals)
        self.head = {"word": head}
        self.head |= self._head_columns(self.words)
        self.shared_head = BroadcastHandle(self.spark, self.head)

    def _choose_head(self, texts: DataFrame) -> tuple[np.ndarray, int]:
        """Return up to `head_size` frequent words in descending order of frequency, and the total token count.

        The cutoff comes from a frequency histogram, which has fewer than sqrt(2N) entries for N tokens.
        """
        candidates = texts.select("text").mapInArrow(
            _find_head_candidates, "word bigint, uses bigint"
        )
        word_counts = materialize(
            candidates.groupBy("word").agg(F.sum("uses").alias("uses"))
        )
        histogram = (
            word_counts.groupBy("uses")
            .count()
            .toArrow()
            .sort_by([("uses", "descending")])
        )
        frequencies = histogram["uses"].to_numpy()
        cutoff = frequencies[
            np.cumsum(histogram["count"].to_numpy()) > self.model.head_size
        ].max(initial=0)
        head = (
            word_counts.where(col("uses") > int(cutoff))
            .toArrow()
            .sort_by([("uses", "descending")])
        )
        return head["word"].to_numpy(), int(frequencies.max(initial=0))

    def _head_columns(self, words: DataFrame) -> Columns:
        """Collect the head rows of an integer DataFrame into arrays indexed by `code`, with zeros for missing words."""
        head_rows = words.where("code >= 0").toArrow()
        columns = {
            name: np.zeros(len(self.head["word"]), np.int64)
            for name in words.columns
            if name != "code"
        }
        for name, values in columns.items():
            values[head_rows["code"].to_numpy()] = head_rows[name].to_numpy()
        return columns

    def tail_of(self, pairs_column: str) -> DataFrame:
        """Return each `shard`'s tail words and their statistics. `pairs_column` is either 'pairs' or 'repeated'."""
        return self.shards.select(
            "shard", explode(f"{pairs_column}_tail").alias("code")
        ).join(self.words, "code")

    def visit(
        self,
        blocks: DataFrame,
        tail: DataFrame,
        states: Sequence[_SamplerState],
        shard_fn: Callable[[pa.Table, _WordStats], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `shard_fn` to each `shard`'s blocks and its words' statistics and variables for the given states."""
        parents = [state.parent for state in states]
        head = self._head_in(states)
        for parent, extras, _ in states:
            extra_columns = (
                col(name).alias(f"{name}_{parent.sweep}")
                for name in ("extra_tables", "extra_servings")
            )
            tail = tail.join(
                extras.where("code < 0").select("code", *extra_columns), "code", "left"
            )
        grouped_tail = self.sharding.group(
            tail.withColumnsRenamed({"shard": "asking", "code": "word"}), "asking"
        )

        def process_shard(shard_blocks: pa.Table, shard_tail: pa.Table) -> pa.Table:
            release_memory()
            return shard_fn(shard_blocks, _WordStats(head, shard_tail, parents))

        return (
            self.sharding.group(blocks, "shard")
            .cogroup(grouped_tail)
            .applyInArrow(process_shard, schema)
        )

    def _head_in(
        self, states: Sequence[_SamplerState]
    ) -> list[BroadcastHandle[Columns]]:
        return [self.shared_head, *(state.head for state in states)]

    def _state(
        self, sweep: int, extras: DataFrame, parent_tables: int
    ) -> _SamplerState:
        """Resample the parent. Its totals assume one table per pair, corrected for words with extra counts."""
        model, outcomes = self.model, self.vocabulary + 1
        shape = model.parent_strength / model.parent_discount + parent_tables
        rate = (
            model.parent_discount
            * model.gamma(shape, sweep, _RESTAURANT_RATE)
            / outcomes
        )
        parent = _ParentRestaurant(model, sweep, outcomes, rate)
        head_extras = self._head_columns(extras)
        tables, servings = (
            self.head[name] + head_extras[f"extra_{name}"]
            for name in ("tables", "servings")
        )
        head = pa.record_batch(
            {
                "word": self.head["word"],
                "servings": servings,
                "sign": np.ones(len(servings), int),
            }
        )
        corrections = extras.selectExpr(
            "code", "stack(2, servings, -1, servings + extra_servings, 1)"
        )
        tail = (
            self.words.selectExpr("code AS word", "servings", "1 AS sign")
            .union(corrections)
            .where("word < 0")
        )
        tail_sums = (
            tail.mapInArrow(
                parent.totals, "customers bigint, tables bigint, weight bigint"
            )
            .groupBy()
            .sum()
            .first()
        )
        head_sums = next(parent.totals(iter([head]))).to_pylist()[0].values()
        customers, parent_tables, weight = (
            head_sum + (tail_sum or 0)
            for head_sum, tail_sum in zip(head_sums, tail_sums)
        )
        parent = replace(
            parent,
            customers=customers,
            tables=parent_tables,
            weight=weight * _WEIGHT_UNIT,
        )
        return _SamplerState(
            parent,
            extras,
            BroadcastHandle(
                self.spark, parent.variables(self.head["word"], tables, servings)
            ),
        )

    def sample(self) -> list[_SamplerState]:
        """Run the sampler from one table per pair. Return the last burn-in state and all states after it."""
        task_id = expr(f"shard DIV {_SHARDS_PER_SWEEP_TASK}")
        blocks = self.shards.select(task_id.alias("shard"), "repeated")
        tail = materialize(
            self.tail_of("repeated").withColumn("shard", task_id).distinct()
        )
        states = [
            self._state(
                0,
                create_literal_df(self.spark, [], _EXTRA_COUNTS_SCHEMA),
                self.vocabulary,
            )
        ]
        for sweep in range(1, self.model.kept_sweeps.stop):
            clean_up_shuffle_files(self.spark)
            sampled = self.visit(
                blocks,
                tail,
                states[-1:],
                partial(_sample_shard_tables, self.model, sweep),
                _EXTRA_COUNTS_SCHEMA,
            )
            sums = (
                F.sum(name).alias(name) for name in ("extra_tables", "extra_servings")
            )
            extras = materialize(sampled.groupBy("code", "servings").agg(*sums))
            states.append(self._state(sweep, extras, states[-1].parent.tables))
            if sweep <= self.model.burn_in:
                states.pop(0).head.release()
        return states

    def head_pairs(self, states: Sequence[_SamplerState]) -> pa.Table:
        """Score the repeated pairs of head words that each make up over 1 / `head_size` of the training tokens."""
        model = self.model
        head = self._head_in(states)
        threshold = self.train_tokens / self.model.head_size

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            words = _WordStats(head)
            for pairs in (
                pairs
                for batch in batches
                for pairs in iter_unpacked_blocks(batch["repeated"])
            ):
                pairs = pairs[:, (pairs[2] > threshold) & ((pairs[0] | pairs[1]) >= 0)]
                scores = _compute_log_probabilities(model, words, pairs)
                yield pa.record_batch(
                    {"pair": pairs[0] << 32 | pairs[1], "score": scores}
                )

        return (
            self.shards.select("repeated")
            .mapInArrow(score_batches, "pair bigint, score double")
            .toArrow()
        )


def score_documents(
    docs: DataFrame,
    training_column: str | None = None,
    model: PitmanYorSettings = PitmanYorSettings(),
) -> DataFrame:
    """Fit the model on rows where the boolean `training_column` is true (default: all), and score every document.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended. Returns `doc_id`,
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, the log10 probability under an add-one unigram
    model as `base_score` and under this model as `score`, and `perplexity`.

    A null or blank text has only the end-of-text token, and a null training flag is treated as false. Rows with the
    same integer `doc_id`, or a null one, all contribute to training and are scored together as one document. With no
    training rows, every token is the unknown word and has probability 1. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    is_training = (
        coalesce(col(training_column), lit(False)) if training_column else lit(True)
    )
    texts = docs.select(
        col("doc_id").cast("bigint"),
        sanitise_text("text").alias("text"),
        is_training.alias("training"),
    )
    corpus = _CorpusCounts(texts.drop("doc_id"), model)
    states = corpus.sample()

    head_pairs = BroadcastHandle(
        docs.sparkSession, corpus.head_pairs(states).combine_chunks()
    )
    clean_up_shuffle_files(docs.sparkSession)
    sharded = texts.drop("training").mapInArrow(
        partial(_score_head, corpus.shared_head, head_pairs, corpus.sharding),
        "shard bigint, pairs binary, doc_ids array<bigint>, sums array<double>",
    )
    lookups = corpus.sharding.deliver(sharded).withColumnRenamed("pairs", "uses")
    blocks = lookups.unionByName(
        corpus.shards.select("shard", "pairs"), allowMissingColumns=True
    )
    bucket_schema = "bucket bigint, doc_id array<bigint>, " + ", ".join(
        f"{name} array<double>" for name in _SUM_COLUMNS
    )
    score_shard = partial(_score_shard, model, corpus.sharding.count)
    bucket_sums = corpus.visit(
        blocks, corpus.tail_of("pairs"), states, score_shard, bucket_schema
    )
    schema = "doc_id bigint, " + ", ".join(f"{name} double" for name in _SUM_COLUMNS)
    sums = corpus.sharding.group(bucket_sums, "bucket").applyInArrow(
        _sum_bucket, schema
    )
    n_tokens = col("n_tokens")
    log_total = np.log10(corpus.train_tokens + corpus.vocabulary + 1)
    return sums.select(
        "doc_id",
        n_tokens.cast("bigint"),
        col("n_known").cast("bigint"),
        lit(corpus.train_tokens).cast("bigint").alias("train_tokens"),
        (col("log_counts") - n_tokens * log_total).alias("base_score"),
        "score",
        F.pow(10.0, -col("score") / n_tokens).alias("perplexity"),
    )
