"""Split batches of texts into words that each use a single Unicode script."""

import unicodedata
from typing import NamedTuple

import numpy as np

from onblock.llm.batches import to_binary_array, get_string_buffers, lengths_to_offsets

# The Unicode blocks of each script, as inclusive ranges of code points.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Odia": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Script IDs start at 1, with one extra ID for all unlisted scripts. 0 marks non-word characters.
_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
SCRIPT_COUNT = _OTHER_SCRIPT + 1


class Vocabulary(NamedTuple):
    """Distinct words as lowercase code ``points`` delimited by ``offsets``, with script and letter count."""

    points: np.ndarray
    offsets: np.ndarray
    script: np.ndarray
    letters: np.ndarray


class Words(NamedTuple):
    """Ordered word occurrences in a batch of texts, each with its position and vocabulary ``entry``."""

    text_no: np.ndarray
    start: np.ndarray
    end: np.ndarray
    entry: np.ndarray


def split_words(texts: list[str]) -> tuple[Words, Vocabulary]:
    """Find single-script runs of letters and combining marks that contain at least one letter."""
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
    script_table, lowercase_table, is_letter = _build_character_tables(code_points)
    scripts = script_table[code_points]
    boundaries = np.flatnonzero(np.diff(scripts, prepend=np.uint8(0)) != 0)
    runs = np.flatnonzero(scripts[boundaries] != 0)
    starts = boundaries[runs]
    ends = boundaries[runs + 1]

    lowercased = lowercase_table[code_points.compress(scripts != 0)]
    encoded = to_binary_array(
        lowercased, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    data, byte_offsets = get_string_buffers(encoded.dictionary)
    vocab_points = data.view("<u4")
    offsets = byte_offsets // 4
    letter_counts = np.diff(lengths_to_offsets(is_letter[vocab_points])[offsets])
    vocabulary = Vocabulary(
        vocab_points, offsets, script_table[vocab_points[offsets[:-1]]], letter_counts
    )

    vocab_ids = encoded.indices.to_numpy()
    has_letters = letter_counts[vocab_ids] > 0
    starts = starts[has_letters]
    ends = ends[has_letters]
    text_starts = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
    )
    base_offsets = text_starts[text_indices]
    return (
        Words(
            text_indices,
            starts - base_offsets,
            ends - base_offsets,
            vocab_ids[has_letters],
        ),
        vocabulary,
    )


def _build_character_tables(
    code_points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build script, lowercase and is-letter lookup tables for ``code_points`` and their lowercase forms."""
    in_use = np.zeros(code_points.max(initial=0) + 1, bool)
    in_use[code_points] = True
    characters = set(map(chr, np.flatnonzero(in_use)))
    characters |= {character.lower()[0] for character in characters}
    size = max(map(ord, characters), default=0) + 1
    script_table = np.zeros(size, np.uint8)
    lowercase_table = np.zeros(size, "<u4")
    is_letter = np.zeros(size, bool)
    for character in characters:
        if unicodedata.category(character)[0] in "LM":
            code_point = ord(character)
            script_table[code_point] = _get_script_id(code_point)
            lowercase_table[code_point] = ord(character.lower()[0])
            is_letter[code_point] = character.isalpha()
    return script_table, lowercase_table, is_letter


def _get_script_id(code_point: int) -> int:
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        if any(first <= code_point <= last for first, last in ranges):
            return script_id
    return _OTHER_SCRIPT
