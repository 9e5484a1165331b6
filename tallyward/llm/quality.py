"""Line-level quality filtering: remove lines that fail a rule, then reject documents that lose too much text.

Filtering lines first preserves a good article despite its menu and footer, while still rejecting pages that
are mostly boilerplate. The filter is a single pass over the texts and needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyward.llm.batches import (
    WordIndex,
    sizes_to_offsets,
    batch_to_columns,
    ranges_to_mask,
    is_whitespace,
    join_lines,
    sizes_to_segment_ids,
    split_lines,
    sum_segments,
    slice_text_batches,
)
from tallyward.llm.tables import select_texts
from tallyward.operators.common.relational import spread

SYMBOLS = "#*$%&|<>"
# Marks that are rare in prose: all ASCII punctuation except that of ordinary sentences.
UNUSUAL_MARKS = "".join(sorted(set(punctuation) - set(".,;:'\"()-")))

# These patterns use RE2 syntax and are matched case-insensitively.
SENTENCE_END = r"""[.!?:…]["'”’»)\]]*(\s|$)|[。！？؟।]"""
MENU_SEPARATOR = r"\||\s[»›>·•]\s"
MENU_ITEM = (
    r"^\W*(home|menu|next|previous|back|back to top|skip to (main )?content|read more|click here|share"
    r"|log ?in|log ?out|sign (in|up|out)|about us|contact us|search|page \d+( of \d+)?)\W*$"
)
BOILERPLATE = (
    r"all rights reserved|^\W*(©|copyright (©|\(c\)|\d{4}))|privacy policy|cookie policy"
    r"|terms of (use|service)|(uses?|accept|use of) cookies|enable javascript|lorem ipsum"
    r"|javascript is (disabled|required)|subscribe to our newsletter|follow us on|share this (article|post)"
    r"|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados"
)

_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "lost_chars",
]
_RULES = ["navigation", "boilerplate", "punctuation"]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the line-level and document-level quality filters."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 40
    max_unusual_mark_share: float = 0.15
    max_words_per_menu_item: int = 4
    max_boilerplate_words: int = 30


def clean_documents(
    documents: DataFrame,
    thresholds: QualityThresholds | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Clean each row independently and add quality metrics and flags. Null and duplicate ids are kept.

    Reads `doc_id` and `text`, and passes through the `carry` columns. A non-blank line is removed and counted
    under the first rule it fails:

    - navigation: short items between separators, or a standalone menu item such as "Back to top";
    - boilerplate: a short legal, cookie or sharing notice;
    - punctuation: no sentence-ending punctuation, a high ratio of unusual marks, or all caps.

    Returns `doc_id`, the cleaned `text`, `n_lines`, `n_<rule>_lines` and these metrics of the original text:
    `n_words`, `word_chars` (code points in words), `lost_chars` (those in removed lines), `n_symbols`,
    `n_dup_lines` (non-blank lines that duplicate an earlier one) and `n_repeat_words` (words in a repeated
    trigram). `base_failed` flags texts that are too short (including empty ones) or too repetitive.
    `kept` is false for those and for texts that lose too many of their word characters.
    """
    thresholds = thresholds or QualityThresholds()
    count_columns = [*_METRIC_COLUMNS, *[f"n_{rule}_lines" for rule in _RULES]]
    texts = spread(select_texts(documents, *carry))
    schema = texts.withColumns(
        dict.fromkeys(count_columns, lit(None).cast("long"))
    ).schema

    def clean_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _clean_batch(batch, thresholds) for batch in slice_text_batches(batches)
        )

    is_repetitive = 100 * col("n_repeat_words") > thresholds.max_repeat_percent * col(
        "n_words"
    )
    is_within_loss_limit = 100 * col("lost_chars") <= thresholds.max_lost_percent * col(
        "word_chars"
    )
    return (
        texts.mapInArrow(clean_partition, schema)
        .withColumn(
            "base_failed", (col("n_words") < thresholds.min_words) | is_repetitive
        )
        .withColumn("kept", ~col("base_failed") & is_within_loss_limit)
    )


def _clean_batch(
    batch: pa.RecordBatch, thresholds: QualityThresholds
) -> pa.RecordBatch:
    lines, n_lines = split_lines(batch["text"])
    words = WordIndex(lines)
    offsets = sizes_to_offsets(n_lines)
    n_words = sum_segments(words.counts, offsets)
    word_chars = np.diff(words.byte_bounds) - _count_marked_bytes_per_line(
        words, is_whitespace(words.data) | (words.data >> 6 == 2)
    )
    line_keys = (
        sizes_to_segment_ids(n_lines) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = pd.Series(line_keys).duplicated().to_numpy() & (words.counts > 0)
    failed_rule = np.select(
        _find_rule_failures(lines, words, word_chars, thresholds),
        range(len(_RULES)),
        -1,
    )
    failed_rule[words.counts == 0] = -1
    return pa.record_batch(
        {
            **batch_to_columns(batch),
            "text": join_lines(lines, n_lines, failed_rule < 0),
            "n_words": n_words,
            "word_chars": sum_segments(word_chars, offsets),
            "n_symbols": sum_segments(_count_chars_per_line(SYMBOLS, words), offsets),
            "n_dup_lines": sum_segments(is_duplicate, offsets),
            "n_repeat_words": _count_repeated_trigram_words(words.codes(), n_words),
            "n_lines": n_lines,
            "lost_chars": sum_segments(word_chars * (failed_rule >= 0), offsets),
            **{
                f"n_{rule}_lines": sum_segments(failed_rule == index, offsets)
                for index, rule in enumerate(_RULES)
            },
        }
    )


def _find_rule_failures(
    lines: pa.Array,
    words: WordIndex,
    word_chars: np.ndarray,
    thresholds: QualityThresholds,
) -> list[np.ndarray]:
    """Return a boolean mask of failing lines for each rule, in `_RULES` order."""

    def matches(pattern: str, candidate_mask: np.ndarray) -> np.ndarray:
        is_match = np.zeros(len(lines), bool)
        is_match[candidate_mask] = pc.match_substring_regex(
            lines.filter(candidate_mask), pattern, ignore_case=True
        )
        return is_match

    is_short = words.counts <= thresholds.max_boilerplate_words
    n_separators = pc.count_substring_regex(lines, MENU_SEPARATOR).to_numpy()
    words_per_item = (words.counts - n_separators) / (n_separators + 1)
    is_menu = (n_separators > 0) & (
        words_per_item <= thresholds.max_words_per_menu_item
    )
    n_unusual_marks = _count_chars_per_line(UNUSUAL_MARKS, words)
    is_noisy = (n_unusual_marks > 2) & (
        n_unusual_marks > thresholds.max_unusual_mark_share * word_chars
    )
    is_all_caps = (words.counts > 3) & (
        2 * _count_chars_per_line(ascii_uppercase, words) > word_chars
    )
    is_all_caps &= ~matches(f"(?-i)[{ascii_lowercase}]", is_all_caps)
    return [
        is_menu | matches(MENU_ITEM, is_short),
        matches(BOILERPLATE, is_short),
        is_noisy | is_all_caps | ~matches(SENTENCE_END, words.counts > 0),
    ]


def _count_repeated_trigram_words(codes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Count each document's words covered by a trigram repeated within it. Trigrams are compared exactly."""
    doc_indices = sizes_to_segment_ids(n_words)
    vocab_size = codes.max(initial=0) + 1
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    bigram_ids, _ = pd.factorize(
        (doc_indices[starts] * vocab_size + codes[starts]) * vocab_size
        + codes[starts + 1]
    )
    repeat_starts = starts[
        pd.Series(bigram_ids * vocab_size + codes[starts + 2])
        .duplicated(keep=False)
        .to_numpy()
    ]
    return sum_segments(
        ranges_to_mask(len(codes), repeat_starts, repeat_starts + 3),
        sizes_to_offsets(n_words),
    )


def _count_chars_per_line(characters: str, words: WordIndex) -> np.ndarray:
    lookup_table = bytes(byte in characters.encode() for byte in range(256))
    return _count_marked_bytes_per_line(
        words, np.frombuffer(words.data.tobytes().translate(lookup_table), bool)
    )


def _count_marked_bytes_per_line(words: WordIndex, byte_mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.byte_bounds))
