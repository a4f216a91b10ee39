"""Pre-tokenization for byte-level BPE: split text into runs of letters, digits, symbols and whitespace."""

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

_UNSEEN, _LETTER, _DIGIT, _SYMBOL, _SPACE = range(5)
_EXAMPLES = {_LETTER: "a", _DIGIT: "1", _SYMBOL: "!"}
# Contraction suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class PreTokenizer:
    """Vectorized pre-tokenizer for batches of texts."""

    def __init__(self):
        self._class_of = np.full(0x110000, _UNSEEN, np.uint8)
        self._splitter = ByteLevel(add_prefix_space=False)

    def starts(self, codepoints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the code points that start a pre-token. ``offsets`` holds the text boundaries."""
        is_boundary = np.zeros(len(codepoints) + 1, bool)
        is_boundary[offsets] = True
        classes = self._classes(codepoints)
        is_start = is_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]
        # Split off the last whitespace character before non-whitespace. A plain space prefixes the next pre-token.
        is_last_space = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
        )
        is_start[:-2] |= is_last_space
        is_start[1:-1] &= ~(is_last_space & (codepoints[:-1] == ord(" ")))
        apostrophes = np.flatnonzero(is_start[:-1] & (codepoints == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for distance, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + distance]]
                matches = matches[codepoints[matches + distance] == ord(letter)]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return is_start[:-1]

    def _classes(self, codepoints: np.ndarray) -> np.ndarray:
        """Classify code points, probing the tokenizers library once per character to match its Unicode version."""
        classes = self._class_of.take(codepoints)
        uncached = np.unique(codepoints[classes == _UNSEEN]).tolist()
        for codepoint in uncached:
            split = self._splitter.pre_tokenize_str
            matches = (
                class_id
                for class_id, example in _EXAMPLES.items()
                if len(split(example + chr(codepoint))) == 1
            )
            self._class_of[codepoint] = next(matches, _SPACE)
        return self._class_of.take(codepoints) if uncached else classes
