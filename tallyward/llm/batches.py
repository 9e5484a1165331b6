"""Vectorized NumPy helpers for words, lines and n-grams in Arrow batches of text."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The arrays built for a slice use roughly 20 times as much memory as its text.
SLICE_BYTES = 2_000_000

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of at most `max_bytes` of `text` plus one row."""
    for batch in batches:
        byte_offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for start, stop in pairwise(find_run_offsets(byte_offsets // max_bytes)):
            yield batch.slice(start, stop - start)


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.column_names, batch.columns, strict=True))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment `sizes` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows with equal `keys`, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given consecutive segment `sizes`."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` between each pair of consecutive `offsets`."""
    return np.diff(sizes_to_offsets(values)[offsets])


def ranges_to_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` marking positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def build_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given `sizes`."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def strings_to_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and the byte offsets delimiting each text."""
    texts = (
        texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    ).cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType | None = None
) -> pa.Array:
    """Invert `strings_to_bytes`. Pass a binary `data_type` to get binary values instead of strings."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type or pa.string(), len(offsets) - 1, buffers)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened lines of `texts` and the line count per text. An empty text has one empty line."""
    lines = pc.split_pattern(texts.cast(pa.string()), "\n")
    return lines.flatten(), pc.list_value_length(lines).to_numpy().astype(np.int64)


def join_lines(lines: pa.Array, counts: np.ndarray, keep_mask: np.ndarray) -> pa.Array:
    """Rebuild texts from the output of `split_lines`, using only the lines selected by `keep_mask`."""
    return pc.binary_join(
        build_list_array(
            lines.filter(keep_mask), sum_segments(keep_mask, sizes_to_offsets(counts))
        ),
        "\n",
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer, so that the sort order of the outputs is unrelated to the inputs."""
    values = (values ^ (values >> np.uint64(32))) * _ODD_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each full sliding window of `window_size` consecutive `hashes`."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    acc = np.zeros(num_windows, np.uint64)
    for shift in range(window_size):
        acc *= _ODD_MULTIPLIER
        acc += hashes[shift : shift + num_windows]
    return mix_bits(acc)


class WordIndex:
    """Index of the words in a batch of texts, numbered consecutively from 0 across the batch.

    `counts` holds the word count per text, `bounds` the index of each text's first word followed by the total,
    and `starts` the byte offset of each word in `data`, the concatenated bytes of the texts.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        self.data, self.byte_bounds = strings_to_bytes(texts)
        self._solid = ~is_whitespace(self.data)
        follows_boundary = np.concatenate([[True], ~self._solid])
        follows_boundary[self.byte_bounds] = True
        self._opens = self._solid & follows_boundary[:-1]
        self.starts = np.flatnonzero(self._opens)
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.Array:
        word_bytes = self.data[self._solid]
        return bytes_to_strings(
            word_bytes,
            np.append(np.flatnonzero(self._opens[self._solid]), len(word_bytes)),
        )

    def codes(self) -> np.ndarray:
        """Return a dictionary code per word. Within this batch, words share a code if and only if they are equal."""
        return self.strings().dictionary_encode().indices.to_numpy().astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word that is deterministic across tasks."""
        encoded = self.strings().dictionary_encode()
        return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram of `window_size` words within one text."""
        window_counts = np.maximum(self.counts - window_size + 1, 0)
        return sizes_to_segment_ids(window_counts), ranges(
            self.bounds[:-1], window_counts
        )

    def phrases(self, start_indices: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Return the given word spans, each joined with single spaces."""
        return pc.binary_join(
            build_list_array(self.strings().take(ranges(start_indices, sizes)), sizes),
            " ",
        )
