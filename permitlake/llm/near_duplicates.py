"""Detect near-duplicate documents with an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents by shingle set, so any number of exact duplicates contributes a single signature.
2. Index each signature by its (coordinate, value) pairs. Two signatures that collide in at least T coordinates
   share a posting outside the T - 1 longest posting lists of each, so only that prefix is joined. The long lists
   caused by boilerplate are skipped and probed in the signatures instead (Li, Lu and Lu, 2008).
3. Within each posting list, keep pairs with at least T collisions and merge them incrementally into candidate
   clusters.
4. Within each cluster, verify edges on the full shingle sets and return their connected components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
)

from permitlake.llm.arrays import splitmix64, sizes_to_offsets, offsets_to_group_ids
from permitlake.llm.tasks import split_batches, sanitise_text
from permitlake.llm.tiles import build_spanning_edges
from permitlake.llm.words import split_lowercase_words, to_utf8_bytes
from permitlake.operators.components import connected_components
from permitlake.operators.joins import join_dimension, prefilter_by_keys
from permitlake.storage.scratch import materialize

_SIGNATURE_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, postings array<bigint>, sketch binary"
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for matching documents whose shingle sets have a Jaccard similarity of at least `percent`.

    Each shingle has `shingle_words` words. A pair at exactly that similarity misses the collision threshold with
    probability below `miss_chance`, and more similar pairs are missed far less often. `block_docs` and
    `block_bytes` control the amount of work per step and do not affect the result.
    """

    percent: int = 75
    shingle_words: int = 5
    coordinates: int = 64
    miss_chance: float = 1e-6
    block_docs: int = 512
    block_bytes: int = 2 << 20

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold that keeps the false negative rate within `miss_chance`."""
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(probability <= self.miss_chance for probability in cdf))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. Short texts are padded to one shingle."""
        words = split_lowercase_words(texts)
        sizes = np.diff(words.offsets)
        padding = self.shingle_words - 1
        padded = np.insert(
            words.vocabulary_hashes()[words.ids],
            np.repeat(words.offsets[1:], padding),
            0,
        )
        shingles = padded[: len(padded) - padding]
        for shift in range(1, self.shingle_words):
            shingles = splitmix64(shingles) ^ padded[shift : shift + len(shingles)]
        starts = sizes_to_offsets(sizes + padding)[:-1]
        ends = starts + np.maximum(sizes - padding, sizes > 0)
        sorted_hashes = (
            np.sort(shingles[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        )
        return [
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            for hashes in sorted_hashes
        ]

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute MinHash signatures as `postings` (hashed coordinate-value pairs) and a `sketch` (one byte each)."""
        for batch in split_batches(batches):
            sets = self.shingle_sets(batch["text"])
            sizes = np.array([len(shingle_set) for shingle_set in sets])
            shingles = np.concatenate(sets)
            non_empty = np.flatnonzero(sizes)
            postings, starts = (
                np.zeros((len(sets), self.coordinates), np.int64),
                sizes_to_offsets(sizes)[non_empty],
            )
            for coordinate in range(self.coordinates):
                postings[non_empty, coordinate] = splitmix64(
                    np.minimum.reduceat(splitmix64(shingles, coordinate), starts),
                    coordinate,
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets
                    ],
                    "postings": list(postings),
                    "sketch": [row.tobytes() for row in postings.astype(np.uint8)],
                }
            )

    def collide(self, sketches: pa.Array) -> np.ndarray:
        """Return a boolean matrix of the sketch pairs that meet the collision threshold.

        Comparing one byte per coordinate can overcount collisions, but never undercounts them.
        """
        values = to_utf8_bytes(sketches)[0].reshape(len(sketches), -1)
        chunk_size = max(1, _MAX_MATRIX_CELLS // values.size)
        counts = [
            (values[i : i + chunk_size, None] == values).sum(axis=2)
            for i in range(0, len(values), chunk_size)
        ]
        return np.concatenate(counts) >= self.min_collisions

    def confirm(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix of the text pairs whose full shingle sets meet the Jaccard threshold.

        Intersection sizes are computed by multiplying an incidence matrix by its transpose.
        """
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles)
        doc_freqs = np.unique(shingles[order], return_counts=True)[1]
        rows = offsets_to_group_ids(sizes_to_offsets(sizes))[order][
            np.repeat(doc_freqs > 1, doc_freqs)
        ]
        offsets = sizes_to_offsets(doc_freqs[doc_freqs > 1])
        columns = offsets_to_group_ids(offsets)
        width = max(1, min(len(offsets) - 1, _MAX_MATRIX_CELLS // len(sets)))
        intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
        for start, end in pairwise([*offsets[:-1:width], offsets[-1]]):
            incidence = np.zeros((len(sets), width), np.float32)
            incidence[rows[start:end], columns[start:end] % width] = 1
            intersection_sizes += (incidence @ incidence.T).astype(np.int64)
        return 100 * intersection_sizes >= self.percent * (
            sizes[:, None] + sizes - intersection_sizes
        )


def _build_prefix_postings(
    signatures: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return the postings that remain after prefix filtering.

    Values unique to one signature are the rarest but cannot match anything, so they need no posting list.
    """
    postings = signatures.select("node", explode("postings").alias("group"))
    list_sizes = materialize(postings.groupBy("group").count().filter("count > 1"))
    shared = prefilter_by_keys(
        postings, list_sizes.select("group"), list_sizes.count()
    ).join(list_sizes, "group")
    rarest_first = shared.groupBy("node").agg(
        sort_array(collect_list(struct("count", "group"))).alias("lists")
    )
    length = size("lists") - (settings.min_collisions - 1)
    prefixes = rarest_first.filter(length > 0).select(
        "node", F.slice("lists.group", 1, length).alias("prefix")
    )
    return materialize(
        prefixes.join(signatures.select("node", "sketch"), "node")
    ).select(
        explode("prefix").alias("group"),
        "node",
        col("sketch").alias("payload"),
        lit(1 / settings.block_docs).alias("weight"),
    )


def _join_candidate_texts(
    texts: DataFrame, clusters: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Join candidate clusters to their texts, prefiltering so that only candidate texts are shuffled."""
    weight = greatest(
        octet_length("text") / settings.block_bytes, lit(1 / settings.block_docs)
    )
    candidates = prefilter_by_keys(
        texts.withColumnRenamed("doc_id", "node"),
        clusters.select("node"),
        clusters.count(),
    )
    members = candidates.dropDuplicates(["node"]).join(clusters, "node")
    return members.select(
        col("component").alias("group"),
        "node",
        col("text").alias("payload"),
        least(weight, lit(1.0)).alias("weight"),
    )


def group_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    `component_id` is the smallest id in the document's connected component.

    Text is split on ASCII whitespace and A-Z are lowercased. A text shorter than a shingle forms a single shingle;
    a null or blank text has no shingles and matches nothing. Each integer `doc_id` should identify one text.
    Duplicate rows get the same result, and if different texts share an id, an arbitrary one is compared. Rows with
    a null id match nothing and are kept. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), sanitise_text("text").alias("text")
    )
    signatures = materialize(texts.mapInArrow(settings.sign, _SIGNATURE_SCHEMA))
    is_matchable = isnotnull("doc_id") & (col("n_shingles") > 0)
    matchable = signatures.filter(is_matchable)
    deduplicated = materialize(
        matchable.groupBy("digest").agg(
            F.min("doc_id").alias("node"),
            first("postings").alias("postings"),
            first("sketch").alias("sketch"),
        )
    )
    candidate_edges = build_spanning_edges(
        _build_prefix_postings(deduplicated, settings), settings.collide
    )
    clusters = materialize(connected_components(candidate_edges))
    verified_edges = build_spanning_edges(
        materialize(_join_candidate_texts(texts, clusters, settings)), settings.confirm
    )
    components = connected_components(verified_edges)
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    component_lookup = deduplicated.join(
        join_dimension(components, min_ids, "component"), "node", "left"
    ).select("digest", coalesce("smallest", "node").alias("component_id"))
    unmatchable = signatures.filter(~is_matchable).withColumn(
        "component_id", col("doc_id")
    )
    return (
        join_dimension(matchable, component_lookup, "digest")
        .unionByName(unmatchable)
        .select(
            "doc_id",
            "n_shingles",
            "component_id",
            col("doc_id").eqNullSafe(col("component_id")).alias("kept"),
        )
    )
