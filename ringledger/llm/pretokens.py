r"""Vectorized byte-level BPE pre-tokenizer for batches of texts.

Reproduces the matches of this regex, which depend only on the classes of adjacent characters::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Suffixes that form a single pre-token with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Splitting a text can introduce spurious boundaries only within this many characters of the split.
BOUNDARY_CONTEXT_CHARS = 1 + max(map(len, CONTRACTIONS))
# Code points with the Unicode White_Space property.
WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
OTHER, LETTER, NUMBER, SPACE = range(4)


class Pretokens:
    """Pre-token boundaries for a batch of non-null texts."""

    def __init__(self, texts: pa.Array) -> None:
        concatenated = "".join(texts.to_pylist())
        self._utf8 = concatenated.encode()
        self._chars = np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)
        self._classes = _classify_chars(self._chars)
        self._borders = np.concatenate(
            [[0], np.cumsum(pc.utf8_length(texts).to_numpy())]
        )
        self._boundaries = self._find_boundaries()

    def pieces(self) -> pa.ListArray:
        """Return the list of pre-tokens for each text."""
        is_leading_byte = np.frombuffer(self._utf8, np.uint8) & 0xC0 != 0x80
        byte_offsets = np.flatnonzero(np.append(is_leading_byte, True))[
            self._boundaries
        ].astype(np.int32)
        buffers = pa.py_buffer(byte_offsets), pa.py_buffer(self._utf8)
        pretokens = pa.StringArray.from_buffers(len(byte_offsets) - 1, *buffers)
        return pa.ListArray.from_arrays(
            np.searchsorted(self._boundaries, self._borders), pretokens
        )

    def clean_ends(self) -> pa.ListArray:
        """Return the end character offsets of the non-whitespace pre-tokens in each text.

        The regex uses lookahead only after whitespace, so a text can be split at any of these
        offsets without changing its pre-tokens.
        """
        ends = self._boundaries[1:]
        ends = ends[self._classes[ends - 1] != SPACE]
        list_offsets = np.searchsorted(ends, self._borders, side="right")
        relative_ends = ends - np.repeat(self._borders[:-1], np.diff(list_offsets))
        return pa.ListArray.from_arrays(list_offsets, relative_ends.astype(np.int32))

    def _find_boundaries(self) -> np.ndarray:
        """Return each pre-token's start offset in the concatenated text, plus the final end."""
        chars, classes = self._chars, self._classes
        is_text_boundary = np.zeros(len(chars) + 1, bool)
        is_text_boundary[self._borders] = True
        is_token_start = is_text_boundary.copy()
        is_token_start[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before a word; if it is a space, prefix the word.
        last_whitespace = np.flatnonzero(
            (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_text_boundary[1:-1]
        )
        is_token_start[last_whitespace] = True
        is_token_start[last_whitespace[chars[last_whitespace] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero((chars == ord("'")) & is_token_start[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[chars[matches + offset] == ord(letter)]
            is_token_start[matches + 1] = False
            is_token_start[matches + 1 + len(suffix)] = True
        return np.flatnonzero(is_token_start)


def _classify_chars(chars: np.ndarray) -> np.ndarray:
    lookup_table = np.zeros(chars.max(initial=0) + 1, np.uint8)
    lookup_table[chars] = True
    distinct_code_points = np.flatnonzero(lookup_table)
    distinct_chars = pa.array(map(chr, distinct_code_points), pa.string())
    class_masks = (
        pc.utf8_is_alpha(distinct_chars),
        pc.utf8_is_numeric(distinct_chars),
        np.isin(distinct_code_points, WHITESPACE_CODE_POINTS),
    )
    lookup_table[distinct_code_points] = np.select(
        [np.asarray(mask) for mask in class_masks], [LETTER, NUMBER, SPACE], OTHER
    )
    return lookup_table[chars]
