"""Vectorized word tokenization for batches of texts, representing each word as a 64-bit hash."""

import sys
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import regex

from tillflow.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    mix64,
)

_SPACE = ord(" ")
_HASH_BASE = 0xD6E8FEB86659FD93
_POWER_CACHE_SIZE = 1 << 20


@dataclass(frozen=True)
class Alphabet:
    """Regex character classes defining word characters (`members`) and which of them to lowercase (`lowered`)."""

    members: str
    lowered: str | None = r"[\p{Lu}\p{Lt}]"


ALPHANUMERIC = Alphabet(r"[\p{L}\p{M}\p{N}]")


class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    A word is a maximal run of alphabet characters. Text `i` has `counts[i]` words starting at index
    `offsets[i]`. `starts` and `ends` are character offsets into the texts joined and padded with spaces.
    """

    def __init__(self, texts: list[str], alphabet: Alphabet = ALPHANUMERIC):
        joined = " ".join(["", *texts, ""])
        self._codes = _case_folding_table(alphabet).take(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        )
        is_word_char = self._codes != _SPACE
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(
            self.starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of each word's source text."""
        return sizes_to_group_ids(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.hash_between(self.starts, self.ends)

    def hash_between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a polynomial hash of each character range, treating every separator as a space."""
        prefix_sums, inverse_powers = self._prefix_sums
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of each `size`-word shingle. Shingles never span texts."""
        start_indices = concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - size + 1, 0)
        )
        combined = self.hashes[: max(len(self.hashes) - size + 1, 0)]
        for offset in range(1, size):
            combined = (
                combined * GOLDEN_GAMMA + self.hashes[offset : offset + len(combined)]
            )
        return start_indices, mix64(combined[start_indices])

    def hash_of_runs(self, start_indices: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Hash variable-length word n-grams using the same hash function as `shingles`."""
        combined = self.hashes[start_indices]
        for offset in range(1, sizes.max(initial=0)):
            next_hashes = self.hashes.take(start_indices + offset, mode="clip")
            combined = np.where(
                offset < sizes, combined * GOLDEN_GAMMA + next_hashes, combined
            )
        return mix64(combined)

    def spelled(self, start_indices: np.ndarray, sizes: np.ndarray) -> list[str]:
        """Return the normalized text of each word n-gram, with words separated by single spaces."""
        normalized = (
            self._codes.tobytes().decode("utf-32-le") if len(start_indices) else ""
        )
        spans = zip(
            self.starts[start_indices].tolist(),
            self.ends[start_indices + sizes - 1].tolist(),
        )
        return [
            " ".join(filter(None, normalized[start:end].split(" ")))
            for start, end in spans
        ]

    @cached_property
    def _prefix_sums(self) -> tuple[np.ndarray, np.ndarray]:
        length = len(self._codes)
        powers, inverse_powers = (
            _cached_powers() if length <= _POWER_CACHE_SIZE else _compute_powers(length)
        )
        prefix_sums = np.zeros(length + 1, np.uint64)
        np.multiply(self._codes, powers[:length], out=prefix_sums[1:])
        return np.cumsum(prefix_sums, out=prefix_sums), inverse_powers


@cache
def _case_folding_table(alphabet: Alphabet) -> np.ndarray:
    """Build a code point lookup table that applies the alphabet's lowercasing and maps separators to spaces."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.full_like(code_points, _SPACE)
    for match in regex.finditer(f"{alphabet.members}+", characters):
        table[match.start() : match.end()] = code_points[match.start() : match.end()]
    for upper_char in (
        regex.findall(alphabet.lowered, characters) if alphabet.lowered else ()
    ):
        table[ord(upper_char)] = ord(upper_char.lower()[0])
    return table


@cache
def _cached_powers() -> tuple[np.ndarray, ...]:
    return _compute_powers(_POWER_CACHE_SIZE)


def _compute_powers(count: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
