"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

In DataFrames, a sequence of ids is a binary value of little-endian unsigned 32-bit integers. Spark can measure, slice,
concatenate and checksum it without unpacking, and ``numpy.frombuffer(value, ID_TYPE)`` reads it.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from cohortkit.functions.columns import ColumnOrName
from cohortkit.llm.ragged import Ragged, sizes_to_offsets
from cohortkit.llm.tasks import blocks, map_texts
from cohortkit.llm.words import Words

ID_TYPE = np.dtype("<u4")

_MAX_REMEMBERED_BYTES = 64 * 2**20
_ENCODING_BLOCK_BYTES = 2**12
_SEPARATOR = " \x01 "
_PROBE = " It's a\ttest,\n\nof  12.5 wörds\x0b-\x0c\r\nthe end . "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def count_ids(ids: ColumnOrName) -> Column:
    """Return the number of token ids in a binary sequence."""
    return (octet_length(ids) / ID_TYPE.itemsize).cast("long")


@dataclass(frozen=True)
class TextEncoder:
    """A serialized tokenizer and the end-of-sequence id to append to every text.

    No other tokens are added, and there is no truncation or padding. A special token that appears literally in a text
    is encoded as its own id.
    """

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "TextEncoder":
        """Load a tokenizer file. The file only needs to exist on the driver."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def token_ids(self, text: ColumnOrName = "text") -> Column:
        """Tokenize a text column. A null or empty text is encoded as just the end id."""
        return map_texts(text, self._encode_to_binary, "binary")

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode a block of texts as token ids.

        If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Each distinct word is
        then encoded only once, which is several times faster.
        """
        if self._word_memory is None:
            ids = _encode_each(self._tokenizer, texts)
        else:
            words = Words.of(texts)
            ids_by_word = self._word_memory.ids_of(words.vocabulary).take(
                words.codes.values
            )
            ids = Ragged(ids_by_word.values, ids_by_word.offsets[words.codes.offsets])
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], self.end_id),
            sizes_to_offsets(ids.sizes + 1),
        )

    def __reduce__(self) -> tuple:
        return type(self), (self.definition, self.end_id)

    def _encode_to_binary(self, texts: pa.Array) -> pa.Array:
        return self.encode(texts).to_binary()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_memory(self) -> "_WordMemory | None":
        by_text, by_word = (
            _encode_each(self._tokenizer, pa.array(parts))
            for parts in ([_PROBE], _PROBE.split())
        )
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        can_cache = np.array_equal(by_text.values, by_word.values) and all(
            [name] == name.split() for name in added_tokens
        )
        return _WordMemory(self._tokenizer) if can_cache else None


class _WordMemory:
    """A per-worker cache of token ids by word, scoped to one job and cleared when it exceeds its size limit."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._forget()

    def ids_of(self, vocabulary: pa.Array) -> Ragged:
        """Return the token ids of each of the given distinct words, encoding and caching any misses."""
        if self._words.nbytes + self._ids.values.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        vocabulary = vocabulary.cast(pa.string())
        vocab_indices = pc.index_in(self._words, vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices.drop_null().to_numpy()] = np.flatnonzero(
            vocab_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._remember(vocabulary.take(misses))
        return self._ids.take(cache_indices)

    def _remember(self, words: pa.Array) -> None:
        old = self._ids
        new = _encode_words(self._tokenizer, words)
        self._words = pa.concat_arrays([self._words, words])
        self._ids = Ragged(
            np.r_[old.values, new.values],
            np.r_[old.offsets[:-1], old.offsets[-1] + new.offsets],
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), Ragged(
            np.zeros(0, ID_TYPE), np.zeros(1, np.int64)
        )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> Ragged:
    """Encode words in bulk by joining them with a control character, which halves the cost per word."""
    [separator_ids] = _ids(tokenizer, [_SEPARATOR])

    def encode_block(block: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(_ids(tokenizer, [_SEPARATOR.join([*block, ""])])[0], ID_TYPE)
        word_ends = (
            np.flatnonzero(ids == separator_ids[0]) if len(separator_ids) == 1 else ()
        )
        if len(word_ends) != len(block):
            # Fall back to per-word encoding if the separator is not a single token, or a word also contains its id.
            return _encode_block(tokenizer, block)
        return np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1

    return _encode_in_blocks(words, encode_block)


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> Ragged:
    return _encode_in_blocks(texts, partial(_encode_block, tokenizer))


def _encode_in_blocks(
    texts: pa.Array, encode_block: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
) -> Ragged:
    """Encode texts in small blocks to limit memory use, as tokenizer output takes about 100 bytes per token."""
    chunks = [np.zeros(0, ID_TYPE)]
    sizes = np.zeros(len(texts), np.int64)
    for block in blocks(pc.binary_length(texts).to_numpy(), _ENCODING_BLOCK_BYTES):
        ids, sizes[block] = encode_block(
            texts[block].to_numpy(zero_copy_only=False).tolist()
        )
        chunks.append(ids)
    return Ragged(np.concatenate(chunks), sizes_to_offsets(sizes))


def _encode_block(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids = _ids(tokenizer, texts)
    return np.fromiter(chain.from_iterable(ids), ID_TYPE), np.fromiter(
        map(len, ids), np.int64
    )


def _ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
