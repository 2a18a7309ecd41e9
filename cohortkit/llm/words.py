"""Tokenization and n-gram hashing for blocks of texts. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from cohortkit.llm.ragged import Ragged, sizes_to_offsets, concat_ranges

# 2**64 divided by the golden ratio, the usual multiplier for multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Texts dictionary-encoded as indices into ``vocabulary``, so string functions run once per distinct word."""

    vocabulary: pa.Array
    codes: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. The input must not contain nulls."""
        words = cls.from_lists(pc.ascii_split_whitespace(texts))
        return cls(
            words.vocabulary,
            words.codes.where(words.each(pc.not_equal(words.vocabulary, ""))),
        )

    @classmethod
    def from_lists(cls, tokens: pa.Array) -> "Words":
        """Encode texts that are already split into lists of words or other tokens."""
        encoded = tokens.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            Ragged(
                encoded.indices.to_numpy(),
                sizes_to_offsets(tokens.value_lengths().to_numpy()),
            ),
        )

    def each(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Look up the value of each word in the texts, given one value per vocabulary entry."""
        return np.asarray(vocab_values).take(self.codes.values)

    def totals(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum the values of the words in each text, given one value per vocabulary entry."""
        return self.codes.sums(self.each(vocab_values))

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word. Hashes are stable across blocks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return Ragged(self.each(hashes), self.codes.offsets)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash whose high bits depend on every input bit."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> 32
    mixed *= GOLDEN_RATIO_64
    return mixed


def ngram_hashes(tokens: Ragged, size: int) -> Ragged:
    """Hash every n-gram of ``size`` consecutive tokens within a row. Shorter rows produce no hashes."""
    n_windows = max(len(tokens.values) - size + 1, 0)
    rolling_hash = np.ones(n_windows, np.uint64)
    for shift in range(size):
        rolling_hash *= GOLDEN_RATIO_64
        rolling_hash += tokens.values[shift : shift + n_windows]
    counts = np.maximum(tokens.sizes - size + 1, 0)
    return Ragged(
        mix_hash(rolling_hash[concat_ranges(tokens.offsets[:-1], counts)]),
        sizes_to_offsets(counts),
    )


def shingle_hashes(words: Ragged, size: int) -> Ragged:
    """Like ``ngram_hashes``, but zero-pad non-empty rows shorter than ``size`` so that they produce one shingle."""
    padded_sizes = np.where(words.sizes > 0, np.maximum(words.sizes, size), 0)
    padded = Ragged(
        np.zeros(padded_sizes.sum(), np.uint64), sizes_to_offsets(padded_sizes)
    )
    padded.values[concat_ranges(padded.offsets[:-1], words.sizes)] = words.values
    return ngram_hashes(padded, size)
