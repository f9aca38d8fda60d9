"""Unicode script lookup and word splitting, where a word is a run of letters in the same script."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np

from assaylake.llm.arrays import code_points

# Inclusive code point ranges of each script's Unicode blocks. All other letters share one catch-all script.
SCRIPT_RANGES = {
    "latin": [
        (0x0000, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
    ],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "gurmukhi": [(0x0A00, 0x0A7F)],
    "gujarati": [(0x0A80, 0x0AFF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "telugu": [(0x0C00, 0x0C7F)],
    "kannada": [(0x0C80, 0x0CFF)],
    "malayalam": [(0x0D00, 0x0D7F)],
    "sinhala": [(0x0D80, 0x0DFF)],
    "thai": [(0x0E00, 0x0E7F)],
    "lao": [(0x0E80, 0x0EFF)],
    "tibetan": [(0x0F00, 0x0FFF)],
    "myanmar": [(0x1000, 0x109F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "ethiopic": [(0x1200, 0x137F)],
    "khmer": [(0x1780, 0x17FF)],
    "kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# All letters are in the first four Unicode planes.
N_CODE_POINTS = 0x40000


class Words(NamedTuple):
    """The words of a text. `letters` holds their concatenated lowercase code points, and `firsts` their offsets in it."""

    starts: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray
    letters: np.ndarray
    firsts: np.ndarray


class Alphabet:
    """Script and lowercase lookup tables by code point. Combining marks count as letters; non-letters have script 0."""

    n_scripts = len(SCRIPT_RANGES) + 2

    def __init__(self):
        characters = list(map(chr, range(N_CODE_POINTS)))
        self._lower = np.array(
            [ord(character.lower()[0]) for character in characters], np.uint32
        )
        self._script = np.ones(N_CODE_POINTS, np.uint8)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 2):
            for first, last in ranges:
                self._script[first : last + 1] = script_id
        self._script *= np.array(
            [unicodedata.category(character)[0] in "LM" for character in characters]
        )

    def words(self, text: str) -> Words:
        chars = code_points(f" {text} ")
        scripts = self._script.take(chars, mode="clip")
        bounds = np.flatnonzero(scripts[1:] != scripts[:-1])
        run_scripts = scripts[bounds[:-1] + 1]
        is_word = run_scripts > 0
        lengths = (bounds[1:] - bounds[:-1])[is_word]
        letters = self._lower.take(chars[scripts > 0])
        return Words(
            bounds[:-1][is_word],
            lengths,
            run_scripts[is_word],
            letters,
            lengths.cumsum() - lengths,
        )
