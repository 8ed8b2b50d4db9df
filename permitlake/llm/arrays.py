"""NumPy and Arrow building blocks for the work inside one task."""

import io
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

_GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def splitmix64(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit integers one to one (SplitMix64). Each salt gives an unrelated order."""
    mixed = values.astype(np.uint64) + np.uint64((salt + 1) * _GOLDEN_GAMMA % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return splitmix64(splitmix64(first) ^ second)


def uniform(keys: np.ndarray, salt: int = 0) -> np.ndarray:
    """A number strictly between 0 and 1 for each key. A retried or repartitioned task draws the same ones."""
    return ((splitmix64(keys, salt).view(np.uint64) >> np.uint64(12)) + 0.5) * 2.0**-52


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element of some consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of rows that are equal in all columns."""
    opens = np.zeros(len(columns[0]) + 1, bool)
    opens[[0, -1]] = True
    for column in columns:
        opens[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(opens)


def build_time_major_layout(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay sequences out so that a recurrence can advance all of them at once.

    Returns the elements' positions, first elements first, and the offsets of each step. Sequences are in
    the same order in every step, longest first, so those that go on are a prefix of the step before.
    """
    sizes = np.diff(offsets)
    starts = offsets[:-1][np.argsort(-sizes, kind="stable")]
    steps = sizes_to_offsets(len(sizes) - np.cumsum(np.bincount(sizes))[:-1])
    step = offsets_to_group_ids(steps)
    return starts[np.arange(steps[-1]) - steps[step]] + step, steps


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into slices whose sizes, but for their last row's, add up to less than the limit."""
    return (
        slice(start, end)
        for start, end in pairwise(
            find_run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches that are sorted by a key so that no key is split. Yields each with the offsets of its keys."""
    held = None
    for batch in batches:
        rows = batch if held is None else pa.concat_batches([held, batch])
        offsets = find_run_offsets(rows[key].to_numpy())[:-1]
        held = rows
        if len(offsets) > 1:
            yield rows[: offsets[-1]], offsets
            held = rows[offsets[-1] :]
    if held is not None and len(held):
        yield held, np.array([0, len(held)])


def pack_columns(*columns: np.ndarray) -> bytes:
    """Compress integer columns. Each keeps only the bytes that it needs, those of equal weight coded together."""
    unsigned = [np.ascontiguousarray(column, "<i8").view("<u8") for column in columns]
    shapes = [
        (len(column), (int(column.max(initial=0)).bit_length() + 7) // 8)
        for column in unsigned
    ]
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [bytes([len(columns)]), stream.compress(np.array(shapes, "<i8").tobytes())]
    for column, (_, width) in zip(unsigned, shapes):
        for weight in range(width):
            plane = (column >> np.uint64(8 * weight)).astype(np.uint8)
            parts += [
                stream.compress(plane),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*parts, stream.flush()])


def unpack_columns(packed: bytes) -> list[np.ndarray]:
    """The columns that were given to `pack`."""
    data = io.BytesIO(
        zstandard.ZstdDecompressor().decompressobj().decompress(packed[1:])
    )
    columns = []
    for size, width in np.frombuffer(data.read(16 * packed[0]), "<i8").reshape(-1, 2):
        column = np.zeros((size, 8), np.uint8)
        for weight in range(width):
            column[:, weight] = np.frombuffer(data.read(size), np.uint8)
        columns.append(column.view("<i8").ravel())
    return columns
