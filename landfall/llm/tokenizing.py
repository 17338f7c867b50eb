"""Encode batches of text as token ids with a pretrained tokenizer."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from landfall.llm.batches import iter_text_slices

_REMEMBERED_BYTES = 32 << 20
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_TRAILING_PUNCTUATION = '.,;:!?")#$%&*'
_PUNCTUATED_WORD = f"^([{_LATIN_LETTERS}]+)([{_TRAILING_PUNCTUATION}]+)$"


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer, shipped to executors with each task, and its end-of-document id."""

    definition: str
    end_id: int
    dtype: np.dtype
    word_wise: bool

    @classmethod
    def from_file(cls, path: str, end_id: int, word_wise: bool = False) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, with truncation and padding disabled.

        Set ``word_wise`` for a tokenizer that discards whitespace and splits letters from punctuation.
        Each task then caches the encoding of each distinct word, producing the same ids several times
        faster. Raises ``ValueError`` if word-level encoding changes the ids of a sample text.
        """
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        dtype = np.dtype(
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
        )
        if word_wise and not _supports_word_encoding(tokenizer, dtype):
            raise ValueError(
                f"The tokens of {path} depend on white space, so it cannot work word by word"
            )
        return cls(tokenizer.to_str(), end_id, dtype, word_wise)

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each batch slice with the token ids of its ``text`` column and the token count per row.

        No special tokens are added, except the end-of-document id after each text.
        """
        tokenizer = Tokenizer.from_str(self.definition)
        encoder = (_WordEncoder if self.word_wise else _TextEncoder)(
            tokenizer, self.dtype
        )
        for batch in iter_text_slices(batches):
            encoded = encoder(batch["text"])
            sizes = encoded.value_lengths().to_numpy().astype(np.int64)
            yield batch, np.insert(
                encoded.flatten().to_numpy(), sizes.cumsum(), self.end_id
            ), sizes + 1


class _TextEncoder:
    """Encodes each text with a single tokenizer call."""

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        self._tokenizer = tokenizer
        self._type = pa.list_(pa.from_numpy_dtype(dtype))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [self._encode(text) for text in texts.to_numpy(zero_copy_only=False)],
            self._type,
        )

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class _WordEncoder(_TextEncoder):
    """Encodes text word by word, keeping the results in a size-limited cache.

    Normalization and pre-tokenization take two thirds of the tokenizer's time, so they are precomputed
    for each Latin letter. Words made up of those letters go directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        super().__init__(tokenizer, dtype)
        self._model = tokenizer.model
        self._letters = frozenset(_LATIN_LETTERS)
        self._spelling = {
            ord(letter): _to_model_input(tokenizer, letter) for letter in _LATIN_LETTERS
        }
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return _encode_by_word(texts.cast(pa.string()), self._apart_from_closing_marks)

    def _apart_from_closing_marks(self, words: pa.Array) -> pa.ListArray:
        separated = pc.replace_substring_regex(words, _PUNCTUATED_WORD, r"\1 \2")
        return _encode_by_word(separated, self._look_up)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._ids = pa.concat_arrays([self._ids, super().__call__(cache_misses)])
        self._words = pa.concat_arrays([self._words, cache_misses])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], self._type)

    def _encode(self, text: str) -> list[int]:
        if text and self._letters.issuperset(text):
            return [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ]
        return super()._encode(text)


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the token ids of each text, encoding each distinct word in the batch only once."""
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)


def _to_model_input(tokenizer: Tokenizer, text: str) -> str:
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is not None:
        text = "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )
    return text


def _supports_word_encoding(tokenizer: Tokenizer, dtype: np.dtype) -> bool:
    samples = [
        " It's  3.5\tkm -\n\nto the café, \r\n(or\vso\f) ",
        f"{_LATIN_LETTERS} {_LATIN_LETTERS[::-1]}",
        *(f"Yes{mark} no{mark * 3}" for mark in _TRAILING_PUNCTUATION),
        *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
    ]
    texts = pa.array(samples)
    return _WordEncoder(tokenizer, dtype)(texts) == _TextEncoder(tokenizer, dtype)(
        texts
    )
