"""Word, line and repetition counts used as inputs to the quality rules."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.batches import iter_text_slices
from landfall.llm.corpus import coalesce_to_empty
from landfall.runtime import register_pickle_by_value

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_WORD_PATTERNS = {
    "n_plain_words": r"^[\p{Ps}\p{Pi}\"'¿¡]?[\p{L}\p{M}\p{N}'’-]+[\p{Pe}\p{Pf}\"]?[.,;:!?]?$",
    "n_letterless_words": r"^\P{L}+$",
    "n_capital_words": r"^\P{L}*(?:\p{Lu}\P{L}*){2,}$",
    "n_noisy_words": r"[!?#*$%&|<>=~^@]{2}",
}
_COUNT_COLUMNS = (
    *("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"),
    *("n_echo_words", "n_top_word", *_WORD_PATTERNS),
)


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the following counts for every row, computed on its full text without a shuffle.

    * ``n_words``, ``word_chars``: words delimited by ASCII whitespace, and their total length in code points.
    * ``n_symbols``: the characters ``#*$%&|<>``.
    * ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    * ``n_repeat_words``: words in any trigram that occurs more than once.
    * ``n_echo_words``: words equal to the previous word. ``n_top_word``: occurrences of the most frequent word.
    * ``n_plain_words``: alphanumeric words with at most ordinary punctuation around them.
    * ``n_letterless_words``, ``n_capital_words``, ``n_noisy_words``: words with no letters, all-uppercase
      words, and words with a run of symbols such as ``!!`` or ``###``.

    All are zero for a null or empty text. Words and lines are compared exactly, not by hash.
    """
    register_pickle_by_value()
    rows = docs.select(
        F.col("doc_id").cast("long"), coalesce_to_empty("text").alias("text")
    )
    return rows.mapInArrow(
        _count_batches,
        ", ".join(f"{name} BIGINT" for name in ("doc_id", *_COUNT_COLUMNS)),
    )


class _DictionaryEncodedItems:
    """The words or lines of a batch of texts, dictionary-encoded so each distinct value is evaluated only once."""

    def __init__(self, lists: pa.ListArray):
        encoded = lists.flatten().dictionary_encode()
        self.distinct = encoded.dictionary
        indices = encoded.indices.to_numpy()
        not_blank = self.matching(_WORD_CHARACTER)[indices]
        self.numbers = indices[not_blank].astype(np.int64)
        self.owners = lists.value_parent_indices().to_numpy()[not_blank]
        self.n_texts = len(lists)

    def matching(self, pattern: str) -> np.ndarray:
        return pc.match_substring_regex(self.distinct, pattern).to_numpy(
            zero_copy_only=False
        )

    def total(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Sum the per-item ``weights`` for each text, or count its items if no weights are given."""
        return np.bincount(self.owners, weights, self.n_texts).astype(np.int64)

    def numbers_within_texts(self) -> np.ndarray:
        """Return each item's id, assigned per distinct (text, value) pair in order of first appearance."""
        return pd.factorize(self.owners * len(self.distinct) + self.numbers)[0]


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        counts = _count_words(batch["text"]) | _count_lines(batch["text"])
        yield pa.record_batch(
            {"doc_id": batch["doc_id"]}
            | {name: counts[name] for name in _COUNT_COLUMNS}
        )


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    words = _DictionaryEncodedItems(pc.ascii_split_whitespace(texts))
    word_features = {
        name: words.matching(pattern) for name, pattern in _WORD_PATTERNS.items()
    }
    word_features["word_chars"] = pc.utf8_length(words.distinct).to_numpy()
    word_features["n_symbols"] = pc.count_substring_regex(
        words.distinct, _SYMBOL_PATTERN
    ).to_numpy()
    word_ids = words.numbers_within_texts()
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, words.owners, np.bincount(word_ids)[word_ids])
    return {
        name: words.total(values[words.numbers])
        for name, values in word_features.items()
    } | {
        "n_words": words.total(),
        "n_repeat_words": words.total(_in_repeated_window(word_ids)),
        "n_echo_words": words.total(np.diff(word_ids, prepend=-1) == 0),
        "n_top_word": top_word_counts,
    }


def _in_repeated_window(word_ids: np.ndarray) -> np.ndarray:
    """Flag the words in repeated trigrams. Texts share no ids, so a trigram spanning two texts never repeats."""
    bigram_ids = pd.factorize(word_ids[:-2] * len(word_ids) + word_ids[1:-1])[0]
    trigram_ids = pd.factorize(bigram_ids * len(word_ids) + word_ids[2:])[0]
    is_repeated = np.bincount(trigram_ids)[trigram_ids] > 1
    mask = np.zeros(len(word_ids), bool)
    for offset in range(3):
        mask[offset : offset + len(is_repeated)] |= is_repeated
    return mask


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = _DictionaryEncodedItems(pc.split_pattern(texts, "\n"))
    is_duplicate = pd.Index(lines.numbers_within_texts()).duplicated()
    return {"n_lines": lines.total(), "n_dup_lines": lines.total(is_duplicate)}
