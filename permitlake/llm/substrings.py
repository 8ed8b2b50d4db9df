"""Remove repeated passages by content-defined chunking with a gear rolling hash (Xia et al., 2014).

Chunk boundaries fall where the hash of the preceding bytes is a local minimum, preferring nearby word starts.
Boundaries therefore depend only on local content: an insertion changes one or two chunks, and the rest keep their
digests even if their offsets shift. A chunk is a duplicate if its digest occurs in an earlier document or earlier in
the same one. Single chunks are short enough to recur by chance, so only longer runs of duplicates are removed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    xxhash64,
)

from permitlake.llm.arrays import (
    splitmix64,
    offsets_to_group_ids,
    hash_pair,
    find_run_offsets,
)
from permitlake.llm.tasks import split_batches, apply_text_udf
from permitlake.llm.words import is_space, is_utf8_start_byte, to_utf8_bytes
from permitlake.operators.joins import prefilter_by_keys
from permitlake.storage.scratch import materialize

# One random number per byte value. With 16 bits and a shift of one, the hash covers the last 16 bytes.
GEAR_TABLE = splitmix64(np.arange(256)).astype(np.uint16)
_INSIDE_WORD = np.uint16(0x8000)
_NEVER = np.uint16(0xFFFF)
_MAX_ID = 2**63 - 1

_CHUNK_SCHEMA = (
    "row bigint, rank bigint, start int, length int, digest bigint, seen_above boolean"
)
_TRIMMED_SCHEMA = (
    "text string, removed_chars bigint, removed array<struct<start: int, end: int>>"
)
_ARROW_RANGES_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_ARROW_TRIMMED_TYPE = pa.struct(
    {"text": pa.string(), "removed_chars": pa.int64(), "removed": _ARROW_RANGES_TYPE}
)


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << 1) + GEAR_TABLE[byte]` at every byte, in four passes that each double the window."""
    hashes = GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << np.uint16(shift)
    return hashes


def _find_local_minima(values: np.ndarray, radius: int) -> np.ndarray:
    """Return the positions whose value is the minimum within `radius`. Ties from periodic text are downsampled."""
    window_min = np.pad(values, radius, constant_values=_NEVER)
    width = 1
    while width <= 2 * radius:
        step = min(width, 2 * radius + 1 - width)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width = width + step
    positions = np.flatnonzero((values == window_min) & (values != _NEVER))
    is_run_start = np.diff(positions, prepend=-radius - 1) > radius
    buckets = (positions - np.maximum.accumulate(positions * is_run_start)) // (
        2 * radius
    )
    return positions[is_run_start | (np.diff(buckets, prepend=0) > 0)]


@dataclass(frozen=True)
class ChunkingSettings:
    """Chunks average about `2 * horizon` bytes. Duplicate runs of at least `min_run_bytes` are removed."""

    horizon: int = 20
    min_run_bytes: int = 120

    def cuts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated bytes of the texts, the text offsets and the chunk offsets."""
        data, offsets = to_utf8_bytes(texts)
        # Pad before each text so the rolling hash and the local-minimum window cannot cross text boundaries.
        pad_width = max(self.horizon, 16)
        padded = np.insert(data, np.repeat(offsets[:-1], pad_width), 0x80)
        scores = compute_gear_hashes(padded[:-1]) >> np.uint16(1)
        scores |= ~is_space(padded[:-1]) * _INSIDE_WORD
        scores |= ~is_utf8_start_byte(padded[1:]) * _NEVER
        boundaries = _find_local_minima(scores, self.horizon) + 1
        pads_before = np.searchsorted(
            offsets + pad_width * np.arange(len(offsets)), boundaries, side="right"
        )
        return data, offsets, np.union1d(boundaries - pad_width * pads_before, offsets)

    def chunks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            data, text_offsets, chunk_offsets = self.cuts(batch["text"].fill_null(""))
            raw_bytes, rows = data.tobytes(), offsets_to_group_ids(
                np.searchsorted(chunk_offsets, text_offsets)
            )
            hashes = (
                xxhash.xxh3_64_intdigest(raw_bytes[start:end])
                for start, end in pairwise(chunk_offsets.tolist())
            )
            digests = np.fromiter(hashes, np.uint64).view(np.int64)
            yield pa.record_batch(
                {
                    "row": batch["row"].take(rows),
                    "rank": batch["rank"].take(rows),
                    "start": (chunk_offsets[:-1] - text_offsets[rows]).astype(np.int32),
                    "length": np.diff(chunk_offsets).astype(np.int32),
                    "digest": digests,
                    "seen_above": pd.Index(hash_pair(rows, digests)).duplicated(),
                }
            )

    def _trim(
        self, text: str | None, duplicates: pa.ListScalar
    ) -> tuple[str | None, int, list[tuple[int, int]]]:
        if not duplicates.is_valid:
            return text, 0, []
        starts, lengths = (field.to_numpy() for field in duplicates.values.flatten())
        run_offsets = find_run_offsets(starts + lengths - np.cumsum(lengths))
        raw_bytes = text.encode()
        segments = []
        removed = []
        byte_offset = 0
        char_offset = 0
        for start, end in zip(
            starts[run_offsets[:-1]].tolist(),
            (starts + lengths)[run_offsets[1:] - 1].tolist(),
        ):
            if end - start >= self.min_run_bytes:
                segments.append(raw_bytes[byte_offset:start].decode())
                char_start = char_offset + len(segments[-1])
                byte_offset = end
                char_offset = char_start + len(raw_bytes[start:end].decode())
                removed.append((char_start, char_offset))
        return (
            "".join([*segments, raw_bytes[byte_offset:].decode()]),
            sum(end - start for start, end in removed),
            removed,
        )

    def trimmer(self) -> Callable[[pa.Array, pa.Array], pa.Array]:
        return lambda texts, duplicates: pa.array(
            map(self._trim, texts.to_pylist(), duplicates), _ARROW_TRIMMED_TYPE
        )


def remove_repeated_passages(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, `removed_chars` and `removed` code point ranges.

    A passage's first occurrence in the document with the smallest integer ID is kept. Other occurrences are removed,
    except for partial chunks at either end. Null and empty texts are unchanged. Rows with a null ID rank last, and
    rows that share an ID are not deduplicated against each other, so duplicate rows get the same result. Other
    columns are ignored, and empty input gives empty output.

    A digest's occurrences are aggregated map-side and never collected, however many documents contain it.
    """
    texts_df = docs.select(
        "doc_id",
        make_valid_utf8("text").alias("text"),
        xxhash64("doc_id", "text").alias("row"),
    )
    ranked_df = texts_df.select(
        "row",
        "text",
        coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID)).alias("rank"),
    )
    chunks_df = materialize(ranked_df.mapInArrow(chunking.chunks, _CHUNK_SCHEMA))
    first_in_doc_df = chunks_df.where("NOT seen_above")
    rank_bounds_df = first_in_doc_df.groupBy("digest").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")
    )
    shared_df = materialize(
        rank_bounds_df.where("first < last").select("digest", "first")
    )
    cross_doc_df = (
        prefilter_by_keys(
            first_in_doc_df, shared_df.select("digest"), shared_df.count()
        )
        .join(shared_df, "digest")
        .where("rank > first")
    )
    duplicates_df = (
        cross_doc_df.unionByName(
            chunks_df.where("seen_above"), allowMissingColumns=True
        )
        .groupBy("row")
        .agg(sort_array(collect_set(struct("start", "length"))).alias("duplicates"))
    )
    trimmed = apply_text_udf(
        chunking.trimmer, _TRIMMED_SCHEMA, col("text"), col("duplicates")
    )
    joined_df = texts_df.join(duplicates_df, "row", "left")
    return joined_df.select("doc_id", trimmed.alias("trimmed")).select(
        "doc_id", "trimmed.*"
    )
