"""Encode text with a Hugging Face tokenizer, caching token IDs per distinct word when the tokenizer allows it."""

import json
import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from surveil.llm.arrays import binary_column, flat_bytes, lengths_to_offsets
from surveil.llm.vocabulary import EncodingCache, id_type

# Pipeline config of a tokenizer that lowercases, drops whitespace and encodes each run of letters independently.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_OTHER, _SPACE, _PUNCTUATION, _LOWER, _UPPER = range(5)
_BYTE_CLASSES = {
    _SPACE: " \t\n\r",
    _PUNCTUATION: ',.;:!?"()[]{}-/#$%&*',
    _LOWER: string.ascii_lowercase,
    _UPPER: string.ascii_uppercase,
}
_WORDS_PER_CALL = 512


def supports_wordwise_encoding(config: dict) -> bool:
    """Return whether encoding word by word is guaranteed to give the same token IDs as encoding the full text."""
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and all(
            token["content"].startswith("<|")
            and token["content"].strip("<|>").isalpha()
            and not token["single_word"]
            for token in config["added_tokens"]
        )
    )


class WordEncoder:
    """Encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.dtype = id_type(max(self._tokenizer.get_vocab().values()) + 1)
        self._by_word = supports_wordwise_encoding(json.loads(tokenizer_json))
        self._memo = EncodingCache(self._encode_words, self.dtype)
        self._class_of = np.full(256, _OTHER, np.uint8)
        for class_id, characters in _BYTE_CLASSES.items():
            self._class_of[list(characters.encode())] = class_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the offsets of each text."""
        if self._by_word:
            return self._memo.concatenated(*self._words(texts))
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        id_arrays = [np.array(encoding.ids, self.dtype) for encoding in encodings]
        return np.concatenate(id_arrays), lengths_to_offsets(
            np.array([len(ids) for ids in id_arrays])
        )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split on whitespace and letter-to-punctuation boundaries, and lowercase initials, to reduce cardinality."""
        data, offsets = flat_bytes(texts)
        classes = self._class_of.take(data)
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = (classes[:-1] == _SPACE) | (
            (classes[:-1] >= _LOWER) & (classes[1:] == _PUNCTUATION)
        )
        is_start[offsets] = True
        is_non_space = classes != _SPACE
        word_offsets = np.searchsorted(
            np.flatnonzero(is_start[:-1] & is_non_space), offsets
        )
        data = data[is_non_space]
        starts = np.flatnonzero(is_start[:-1][is_non_space])
        # An uppercase letter followed by a combining mark may compose differently from its lowercase form.
        upper_starts = starts[
            (self._class_of[data[starts]] == _UPPER)
            & (data.take(starts + 1, mode="clip") < 0x80)
        ]
        data[upper_starts] += ord("a") - ord("A")
        return binary_column(data, np.append(starts, len(data))), word_offsets

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        encoded = []
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = [
                word.decode()
                for word in words[batch_start : batch_start + _WORDS_PER_CALL]
            ]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            id_bytes = np.array(encoding.ids, self.dtype).tobytes()
            offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
                * self.dtype.itemsize
            )
            encoded += [
                id_bytes[start:end] for start, end in pairwise(offsets.tolist())
            ]
        return encoded
