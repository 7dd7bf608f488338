"""SentencePiece text normalization with byte-level alignment to the original text."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.batches import sizes_to_offsets

# SentencePiece's replacements for a space and for an invalid UTF-8 byte.
SPACE_SYMBOL = "▁".encode()
REPLACEMENT_CHARACTER = "�".encode()

# (match length in bytes, replacement)
RuleMatch = tuple[int, bytes]


@dataclass(frozen=True)
class CharacterMap:
    """A compiled character map: a double-array trie whose leaves point into a string pool."""

    units: np.ndarray
    pool: bytes

    @classmethod
    def parse(cls, compiled: bytes) -> "CharacterMap":
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        return cls(np.frombuffer(compiled[4:trie_end], "<u4"), compiled[trie_end:])

    def matches(self, text: bytes) -> Iterator[tuple[int, RuleMatch]]:
        """Yield (offset, match) pairs, shortest first. Traversal is vectorized over all offsets."""
        if not len(self.units):
            return
        data = np.frombuffer(text, np.uint8)
        starts = np.arange(len(text))
        length = 0
        nodes = np.full(len(text), _child_offset(self.units[0]))
        while len(starts):
            byte = data[starts + length]
            nodes, length = nodes ^ byte, length + 1
            has_child = self.units[nodes] & 0x800000FF == byte
            starts = starts[has_child]
            units = self.units[nodes[has_child]]
            nodes = nodes[has_child] ^ _child_offset(units)
            has_leaf = units & 0x100 != 0
            pool_offsets = self.units[nodes[has_leaf]] & 0x7FFFFFFF
            for start, offset in zip(starts[has_leaf].tolist(), pool_offsets.tolist()):
                yield start, (length, self.pool[offset : self.pool.index(0, offset)])
            in_bounds = starts + length < len(text)
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]


def _child_offset(units: np.ndarray) -> np.ndarray:
    return (units >> 10) << ((units & 0x200) >> 6)


@dataclass(frozen=True)
class Normalizer:
    """A model's text normalizer. `symbols` are user-defined pieces, which are left unchanged."""

    character_map: CharacterMap
    symbols: tuple[bytes, ...]
    add_dummy_space: bool
    remove_extra_spaces: bool
    escape_spaces: bool
    space_as_suffix: bool

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalized text and the source offset of each byte, plus an end offset."""
        rules, start = self._rules(text), 0
        while self.remove_extra_spaces:
            length, replacement = rules.get(start, (1, text[start : start + 1]))
            if replacement != b" ":
                break
            start += length
        add_space = self.add_dummy_space and start < len(text)
        space = SPACE_SYMBOL if self.escape_spaces else b" "

        normalized, alignment = _apply_rules(text, rules)
        if self.remove_extra_spaces:
            normalized, alignment = _collapse_spaces(normalized, alignment)
        if add_space and not self.space_as_suffix:
            normalized = b" " + normalized
            alignment = np.insert(alignment, 0, start)
        if self.remove_extra_spaces:
            normalized, alignment = _strip_trailing_spaces(space, normalized, alignment)
        if add_space and self.space_as_suffix:
            normalized = normalized + b" "
            alignment = np.append(alignment, alignment[-1])
        is_space = np.frombuffer(normalized + b"\0", np.uint8) == ord(" ")
        return normalized.replace(b" ", space), alignment.repeat(
            1 + is_space * (len(space) - 1)
        )

    def _rules(self, text: bytes) -> dict[int, RuleMatch]:
        """Map each matching offset to its longest rule. Symbols override the character map."""
        rules = dict.fromkeys(_find_malformed_bytes(text), (1, REPLACEMENT_CHARACTER))
        rules.update(self.character_map.matches(text))
        for symbol in sorted((sym for sym in self.symbols if sym in text), key=len):
            matches = re.finditer(b"(?=%s)" % re.escape(symbol), text)
            rules |= {match.start(): (len(symbol), symbol) for match in matches}
        return rules


def _apply_rules(text: bytes, rules: dict[int, RuleMatch]) -> tuple[bytes, np.ndarray]:
    """Apply rules left to right, aligning every byte of a character to its start offset."""
    is_char_start = np.frombuffer(text + b"\0", np.uint8) & 0xC0 != 0x80
    char_starts = np.maximum.accumulate(
        np.arange(len(text) + 1, dtype=np.int32) * is_char_start
    )
    parts, alignment, pos = [], [], 0
    for start, (length, replacement) in sorted(rules.items()):
        if start >= pos:
            parts += [text[pos:start], replacement]
            alignment += [
                char_starts[pos:start],
                np.full(len(replacement), start, np.int32),
            ]
            pos = start + length
    return b"".join([*parts, text[pos:]]), np.concatenate(
        [*alignment, char_starts[pos:]]
    )


def _find_malformed_bytes(text: bytes) -> list[int]:
    if len(text.decode(errors="ignore").encode()) == len(text):
        return []
    characters = text.decode(errors="surrogateescape")
    starts = sizes_to_offsets(
        [len(char.encode(errors="surrogateescape")) for char in characters]
    ).tolist()
    return [
        start for start, char in zip(starts, characters) if "\udc80" <= char <= "\udcff"
    ]


def _collapse_spaces(text: bytes, alignment: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Strip leading spaces and collapse consecutive spaces into one."""
    data = np.frombuffer(b" " + text, np.uint8)
    keep_mask = (data[1:] != ord(" ")) | (data[:-1] != ord(" "))
    return data[1:][keep_mask].tobytes(), alignment[np.append(keep_mask, True)]


def _strip_trailing_spaces(
    space: bytes, text: bytes, alignment: np.ndarray
) -> tuple[bytes, np.ndarray]:
    end = len(text)
    while text.endswith((b" ", space), 0, end):
        end -= len(space) if text.endswith(space, 0, end) else 1
    return text[:end], alignment[: end + 1]
