"""SentencePiece text normalisation that tracks the source offset of every output byte."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_SPACE, _ESCAPED_SPACE = b" ", "▁".encode()


class CharacterMap:
    """A precompiled character map: a double-array trie of byte strings, then their replacements.

    Each trie unit stores its label in bits 0 to 7, an end-of-key flag in bit 8, and its child
    offset from bit 10 up, shifted left by 8 if bit 9 is set. A unit with bit 31 set stores the
    position of a replacement instead.
    """

    def __init__(self, compiled: bytes):
        trie_size = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled[4 : 4 + trie_size], "<u4").astype(np.int64)
        self._replacements = compiled[4 + trie_size :]

    def longest_matches(self, data: np.ndarray) -> dict[int, tuple[int, bytes]]:
        """Map each matching start offset to the end offset and replacement of its longest match."""
        if not len(self._units):
            return {}
        # Traverse the trie from all offsets at once; most fail to match on their first byte.
        starts = np.arange(len(data))
        nodes = np.full(len(data), _child_offsets(self._units[0]))
        matches, depth = {}, 0
        while len(starts):
            labels = data[starts + depth]
            units = self._units[nodes ^ labels]
            is_match = units & 0x800000FF == labels
            starts, units = starts[is_match], units[is_match]
            nodes = (nodes ^ labels)[is_match] ^ _child_offsets(units)
            depth += 1
            is_terminal = units & 0x100 > 0
            positions = self._units[nodes[is_terminal]] & 0x7FFFFFFF
            for start, position in zip(
                starts[is_terminal].tolist(), positions.tolist()
            ):
                replacement = self._replacements[
                    position : self._replacements.index(0, position)
                ]
                matches[start] = start + depth, replacement
            in_bounds = starts + depth < len(data)
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return matches


@dataclass(frozen=True)
class Normaliser:
    """Normalises text using a model's character map, protected symbols and whitespace rules."""

    character_map: CharacterMap
    protected: Sequence[bytes] = ()
    adds_space: bool = True
    adds_at_end: bool = False
    trims_spaces: bool = True
    escapes_spaces: bool = True

    def normalise(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised UTF-8 text and the source offset of each byte, plus the end offset.

        All bytes of a character or replacement map to the start offset of their source span.
        """
        text, offsets = self._mapped(source)
        if not source or self.trims_spaces and self._is_blank(source, text):
            return b"", offsets[-1:]
        if self.trims_spaces:
            text, offsets = _remove_extra_spaces(text, offsets)
        if self.adds_space and not self.adds_at_end:
            text = _SPACE + text
            offsets = np.append(offsets[0], offsets)
        space = _ESCAPED_SPACE if self.escapes_spaces else _SPACE
        widths = np.where(
            np.frombuffer(text + b"$", np.uint8) == ord(_SPACE), len(space), 1
        )
        text = text.replace(_SPACE, space)
        offsets = np.repeat(offsets, widths)
        while self.trims_spaces and text.endswith(space):
            text = text[: -len(space)]
            offsets = offsets[: -len(space)]
        if self.adds_space and self.adds_at_end:
            text = text + space
            offsets = np.append(offsets, [offsets[-1]] * len(space))
        return text, offsets

    def _mapped(self, source: bytes) -> tuple[bytes, np.ndarray]:
        is_char_start = np.frombuffer(source + b"$", np.uint8) & 0xC0 != 0x80
        offsets = np.arange(len(source) + 1, dtype=np.int32)
        offsets = np.maximum.accumulate(offsets * is_char_start)
        text_parts, offset_parts, pos = [], [], 0
        for start, end, replacement in self._replacements(source):
            text_parts += [source[pos:start], replacement]
            offset_parts += [
                offsets[pos:start],
                np.full(len(replacement), start, np.int32),
            ]
            pos = end
        return b"".join([*text_parts, source[pos:]]), np.concatenate(
            [*offset_parts, offsets[pos:]]
        )

    def _replacements(self, source: bytes) -> Iterator[tuple[int, int, bytes]]:
        """Yield non-overlapping, leftmost-longest matches as (start, end, replacement)."""
        matches = self.character_map.longest_matches(np.frombuffer(source, np.uint8))
        for symbol in sorted(self.protected, key=len):
            for match in re.finditer(b"(?=%b)" % re.escape(symbol), source):
                matches[match.start()] = match.start() + len(symbol), symbol
        pos = 0
        for start, (end, replacement) in sorted(matches.items()):
            if start >= pos:
                yield start, end, replacement
                pos = end

    def _is_blank(self, source: bytes, text: bytes) -> bool:
        """Check if every character maps to one space. Deleted ones still get the added space."""
        replacements = (replacement for _, _, replacement in self._replacements(source))
        return not text.strip(_SPACE) and all(
            replacement == _SPACE for replacement in replacements
        )


def _child_offsets(units: np.ndarray) -> np.ndarray:
    return units >> 10 << ((units & 0x200) >> 6)


def _remove_extra_spaces(text: bytes, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Drop leading spaces and spaces that continue a run started by another source character."""
    data = np.frombuffer(text, np.uint8)
    is_space = data == ord(_SPACE)
    run_starts = np.maximum.accumulate(
        np.where(is_space, 0, np.arange(1, len(data) + 1))
    )
    keep_mask = ~is_space | ((run_starts > 0) & (offsets[run_starts] == offsets[:-1]))
    return data[keep_mask].tobytes(), offsets[np.append(keep_mask, True)]
