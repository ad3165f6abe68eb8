"""Byte-level BPE vocabularies in tiktoken's format: one base64 token and its rank per line."""

import base64
import os
import re
import sys
from functools import cache
from itertools import groupby
from pathlib import Path

import regex
import tiktoken

# Splits text into pre-tokens. BPE merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MULTILINGUAL_VOCAB_FILE = "byte_bpe_multi_50k.tiktoken"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load the token-to-rank mapping. Defaults to the multilingual vocabulary in `$TOKENIZER_DIR`."""
    vocab_path = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_VOCAB_FILE)
    )
    lines = (
        line.split() for line in vocab_path.read_bytes().splitlines() if line.strip()
    )
    return {
        token: int(rank)
        for encoded, rank in lines
        if (token := base64.b64decode(encoded))
    }


class PreTokenizer:
    """Regex pre-tokenizer that splits text at exactly the same boundaries as tiktoken."""

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        self._too_new = _letters_unknown_to_tiktoken()

    def __call__(self, text: str) -> list[str]:
        if not self._too_new.search(text):
            return self._pattern.findall(text, concurrent=False)
        masked_text = self._too_new.sub("\ufffd", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        ]


@cache
def _letters_unknown_to_tiktoken() -> re.Pattern:
    """Build a regex for letters and digits newer than tiktoken's Unicode version, which it treats as symbols."""
    alnum_pattern = r"[\p{L}\p{N}]"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    letters = "".join(
        regex.findall(f"{alnum_pattern}+", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    encoding = tiktoken.Encoding(
        "letters", pat_str=alnum_pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    unknown = sorted(
        set(letters).difference(encoding.decode(encoding.encode_ordinary(letters)))
    )
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(unknown), lambda entry: ord(entry[1]) - entry[0]
        )
    )
    ranges = "".join(f"{run[0][1]}-{run[-1][1]}" for run in runs)
    return re.compile(f"[{ranges}]" if ranges else "(?!)")
