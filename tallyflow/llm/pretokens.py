"""Split texts into the pre-tokens that byte-level BPE encodes independently.

What `\\p{L}` or `\\p{N}` matches depends on the regex engine's Unicode version. Rank tables are used with tiktoken's
engine, so characters it does not support yet must be treated as unassigned here too, or the token ids would differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

# Pre-tokenization pattern for the GPT-2 vocabulary and its derivatives.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A noncharacter: no version of Unicode will ever assign this code point.
_UNASSIGNED = "\uffff"


class PreTokenizer:
    """Splits text into regex matches, classifying characters the same way as tiktoken."""

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        self._too_recent = _unsupported_chars_pattern()

    def split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Yield the list of pre-tokens for each text. A null text yields an empty list."""
        unsupported_flags = pc.match_substring_regex(
            texts, self._too_recent
        ).to_pylist()
        for text, has_unsupported in zip(texts.to_pylist(), unsupported_flags):
            if has_unsupported:
                masked = regex.sub(self._too_recent, _UNASSIGNED, text)
                yield [
                    text[match.start() : match.end()]
                    for match in self._pattern.finditer(masked)
                ]
            else:
                yield self._pattern.findall(text or "")


@cache
def _unsupported_chars_pattern() -> str:
    """Build a pattern matching characters that are assigned in the `regex` package but unassigned in tiktoken."""
    code_points = np.r_[:0xD800, 0xE000:0x110000].astype("<u4")
    assigned = regex.sub(r"\p{Cn}+", "", code_points.tobytes().decode("utf-32-le"))
    # With only single-byte tokens, an encoding returns the raw bytes of whatever its pattern matches.
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    unsupported = np.array(
        sorted(
            map(ord, bytes(encoding.encode_ordinary(assigned + _UNASSIGNED)).decode())
        )
    )
    runs = np.split(unsupported, np.flatnonzero(np.diff(unsupported) > 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"
