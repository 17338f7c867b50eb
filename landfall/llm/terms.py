"""Vectorised extraction of hashed terms from a batch of texts."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array

from landfall.llm.batches import SLICE_ITEMS, slice_by_budget
from landfall.llm.factorization import TermSets

STEM_LENGTHS = (4, 5, 6, 7)
HASH_BITS = 31

_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"
# Scripts without spaces between words are tokenized character by character.
_STANDALONE_CHARACTER = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
_CODE_POINT_BITS = 21
# Long texts are hashed in chunks that end on word boundaries, to bound the size of intermediate arrays.
_PASSAGE = re.compile(rf".{{1,{SLICE_ITEMS}}}\S*", re.DOTALL)


def extract_term_sets(texts: pa.Array) -> Iterator[TermSets]:
    """Yield, per slice, the hashes of each text's lowercased words and of the prefix stems that inflections share."""
    texts = texts.fill_null("")
    for span in slice_by_budget(pc.binary_length(texts).to_numpy(), SLICE_ITEMS):
        lowercased = [f"{text} ".lower() for text in texts[span].to_pylist()]
        ends = np.cumsum([len(text) for text in lowercased])
        packed_keys = []
        for chunk in _PASSAGE.finditer("".join(lowercased)):
            starts, hashes = _hash_terms(chunk[0])
            doc_indices = ends.searchsorted(chunk.start() + starts, "right")
            packed_keys.append(_distinct(doc_indices << HASH_BITS | hashes))
        doc_indices, terms = np.divmod(
            _distinct(np.concatenate(packed_keys)), 1 << HASH_BITS
        )
        yield TermSets(terms.astype(np.int32), doc_indices, len(lowercased))


def _hash_terms(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of each term.

    A term's hash is the sum of its (position, character) hashes, so one prefix sum covers every word and stem.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    in_word, standalone = _classify_code_points(code_points)
    starts = np.flatnonzero(
        (np.diff(in_word + 2 * standalone, prepend=-1) != 0) | standalone
    )
    lengths = np.diff(starts, append=len(code_points))
    positions = np.arange(len(code_points)) - starts.repeat(lengths)
    prefix_sums = np.insert(
        hash_array(positions << _CODE_POINT_BITS | code_points).cumsum(), 0, 0
    )

    starts, lengths = starts[in_word[starts]], lengths[in_word[starts]]
    stem_starts = [starts[lengths > n] for n in STEM_LENGTHS]
    stem_hashes = [
        ~(prefix_sums[offsets + n] - prefix_sums[offsets])
        for n, offsets in zip(STEM_LENGTHS, stem_starts)
    ]
    hashes = np.concatenate(
        [prefix_sums[starts + lengths] - prefix_sums[starts], *stem_hashes]
    ) >> (64 - HASH_BITS)
    return np.concatenate([starts, *stem_starts]), hashes.astype(np.int64)


def _distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.diff(keys, prepend=-1) != 0]


def _classify_code_points(code_points: np.ndarray) -> list[np.ndarray]:
    """Return two masks: whether each code point is part of a word, and whether it is a word by itself."""
    distinct_points = np.flatnonzero(np.bincount(code_points))
    characters = pa.array(map(chr, distinct_points))
    lookup_tables = np.zeros((2, distinct_points[-1] + 1), bool)
    for table, pattern in zip(lookup_tables, (_WORD_CHARACTER, _STANDALONE_CHARACTER)):
        table[distinct_points] = pc.match_substring_regex(characters, pattern)
    return [table[code_points] for table in lookup_tables]
