"""Corpus tokenization with the `tokenizers` library, memoized to avoid encoding the same word twice.

Common tokenizers never produce a token that spans the end of a word and the whitespace, comma or period
after it. Texts are split into *chunks* at those boundaries, and each worker caches the result per chunk.
"""

import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyward.llm.batches import (
    sizes_to_offsets,
    strings_to_bytes,
    is_whitespace,
    build_list_array,
    hash_strings,
    bytes_to_strings,
    sum_segments,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_MAX_CACHE_BYTES = 48_000_000
_CHUNKS_PER_CALL = 5_000
# Chunking is disabled for a tokenizer if it changes how this text is encoded.
_PROBE_TEXT = (
    "It's a  test,\n\n of 12 345 cuts.\n\tNew York été 東京 (x) e.g., a.b,c !\r\n  end "
)


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Callable[[], "Vocabulary"]:
    """Broadcast a vocabulary file (a few megabytes), so it only needs to exist on the driver.

    Returns a function that lazily loads the worker's `Vocabulary` and caches it for the broadcast's lifetime.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_vocabulary() -> Vocabulary:
        if "loaded" not in broadcast.value:
            broadcast.value["loaded"] = Vocabulary(broadcast.value["definition"])
        return broadcast.value["loaded"]

    return get_vocabulary


class MemoCache:
    """Memoizes an expensive string-to-list function, using at most `limit` bytes.

    Lookups use binary search over sorted hashes, which take a fraction of the memory of a dict.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], pa.ListArray],
        limit: int = _MAX_CACHE_BYTES,
    ) -> None:
        self._compute, self._limit = compute, limit
        self._keys = pa.array([""])
        self._values = compute([""])
        self._hashes = hash_strings(self._keys)
        self._rows = np.zeros(1, np.int32)

    def look_up(self, keys: pa.Array) -> pa.ListArray:
        """Return the list for each key, computing any cache misses. `keys` must be distinct."""
        hashes = hash_strings(keys)
        rows = self._rows.take(np.searchsorted(self._hashes, hashes), mode="clip")
        misses = np.flatnonzero(pc.not_equal(self._keys.take(rows), keys))
        misses = misses[np.argsort(hashes[misses])]
        rows[misses] = len(self._keys) + np.arange(len(misses))
        self._learn(keys.take(misses), hashes[misses], rows[misses])
        values = self._values.take(rows)
        self._forget()
        return values

    def _learn(self, keys: pa.Array, hashes: np.ndarray, rows: np.ndarray) -> None:
        batches = (
            keys[start : start + _CHUNKS_PER_CALL]
            for start in range(0, len(keys), _CHUNKS_PER_CALL)
        )
        results = [
            self._compute(batch.to_numpy(zero_copy_only=False).tolist())
            for batch in batches
        ]
        self._keys = pa.concat_arrays([self._keys, keys])
        self._values = pa.concat_arrays([self._values, *results])
        insert_positions = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_positions, hashes)
        self._rows = np.insert(self._rows, insert_positions, rows)

    def _forget(self) -> None:
        """Evict entries until the cache fits its limit, newest first since frequent strings appear early."""
        while (
            sum(
                array.nbytes
                for array in (self._keys, self._values, self._hashes, self._rows)
            )
            > self._limit
        ):
            new_size = len(self._keys) * 3 // 4
            self._keys, self._values = self._keys[:new_size], self._values[:new_size]
            self._hashes, self._rows = (
                self._hashes[self._rows < new_size],
                self._rows[self._rows < new_size],
            )


class Vocabulary:
    """A tokenizer wrapper that adds no special tokens and disables truncation and padding.

    A special token that appears literally in a text is encoded as that token, matching the library default.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, self._added)) or '(?!)'})"
        )
        self._ids, self._pre_tokens = MemoCache(self._encode_chunks), MemoCache(
            self._split_chunks
        )

        self.has_plain_added_tokens = not any(
            any([token.lstrip, token.rstrip, token.single_word, token.normalized])
            or re.search(r"[\s,.]", token.content)
            for token in added_tokens
        )
        chunked_ids = self._encode_chunks(
            _split_at_word_boundaries(pa.array([_PROBE_TEXT]))[0].to_pylist()
        ).flatten()
        self._may_cut = (
            self.has_plain_added_tokens
            and chunked_ids == self._encode_chunks([_PROBE_TEXT]).flatten()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the token count per text."""
        chunks, counts = self._chunks(texts)
        ids = self._ids.look_up(chunks.dictionary).take(chunks.indices)
        return ids.flatten().to_numpy(), sum_segments(
            pc.list_value_length(ids).to_numpy(), sizes_to_offsets(counts)
        )

    def pre_tokenize(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the concatenated pre-tokens of `texts` and the count per text. Added tokens appear as ''."""
        chunks, counts = self._chunks(texts)
        pre_tokens = self._pre_tokens.look_up(chunks.dictionary)
        encoded = pre_tokens.flatten().dictionary_encode()
        codes = build_list_array(
            encoded.indices, pc.list_value_length(pre_tokens).to_numpy()
        ).take(chunks.indices)
        pre_token_counts = sum_segments(
            pc.list_value_length(codes).to_numpy(), sizes_to_offsets(counts)
        )
        return (
            pa.DictionaryArray.from_arrays(codes.flatten(), encoded.dictionary),
            pre_token_counts,
        )

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the number of tokens the model produces for each pre-token."""
        tokenize = self._tokenizer.model.tokenize
        return pa.array(
            [len(tokenize(text)) if text else 1 for text in pre_tokens.to_pylist()],
            pa.int64(),
        )

    def _chunks(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        chunks, counts = (
            _split_at_word_boundaries(texts)
            if self._may_cut
            else (texts, np.ones(len(texts), int))
        )
        return chunks.cast(pa.string()).dictionary_encode(), counts

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(chunks)
        )
        return build_list_array(np.array(encoding.ids, np.int32), sizes)

    def _split_chunks(self, chunks: list[str]) -> pa.ListArray:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def split(text: str) -> list[str]:
            if text in self._added:
                return [""]
            text = normalizer.normalize_str(text) if normalizer is not None else text
            splits = (
                pre_tokenizer.pre_tokenize_str(text)
                if pre_tokenizer is not None
                else [(text, None)]
            )
            return [pre_token for pre_token, _ in splits if pre_token]

        split_on_added_tokens = self._added_pattern.split
        pre_tokens = [
            [
                pre_token
                for part in split_on_added_tokens(chunk)
                if part
                for pre_token in split(part)
            ]
            for chunk in chunks
        ]
        return pa.array(pre_tokens, pa.list_(pa.string()))


def encode_with_end(
    vocabulary: Vocabulary, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode `texts` with `Vocabulary.encode` and append `end_id` to each text."""
    ids, counts = vocabulary.encode(texts)
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split `texts` into chunks, returning all chunks and the chunk count per text."""
    data, text_offsets = strings_to_bytes(texts)
    split_points = np.flatnonzero(is_whitespace(data[1:]) & (data[:-1] > 32)) + 1
    # Never split after a character that may be Unicode whitespace (UTF-8 lead byte C2, E1, E2 or E3).
    two_back, three_back = (
        data.take(split_points - distance, mode="clip") for distance in (2, 3)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        split_points[(two_back != 0xC2) & ((three_back < 0xE1) | (three_back > 0xE3))]
    ] = True
    before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[
        before_punct[
            (data[before_punct] >= ord("a")) & (data[before_punct] <= ord("z"))
        ]
        + 1
    ] = True
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return bytes_to_strings(data, chunk_offsets), np.diff(
        np.searchsorted(chunk_offsets, text_offsets)
    )
