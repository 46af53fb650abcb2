"""Batch tokenization that caches token ids per word when doing so cannot change the result."""

import codecs
import json
import re
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tablewarden.llm.texts import Texts, to_binary_array, flatten_bytes, is_space

TOKEN = np.dtype("<u4")
REMEMBERED_BYTES = 8 << 20

# Byte-level vocabularies map bytes with no visible Latin-1 character to code points starting at U+0100.
_INVISIBLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(0x100 + _INVISIBLE.index(byte) if byte in _INVISIBLE else byte)
    for byte in range(256)
)
# Below this code point, all recent Unicode versions agree on which characters are letters.
_END_OF_OLD_SCRIPTS = "\u0800"


class Encoder:
    """Encodes text with a ``tokenizers`` definition, without special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._by_word = _splits_at_spaces(json.loads(definition))
        self._words = self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int64)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets into them."""
        texts = Texts(column)
        boundaries = (
            _find_word_boundaries(texts) if self._by_word else np.unique(texts.bounds)
        )
        # Put cached words first, so they keep their dictionary indices and new words are appended.
        num_cached = len(self._words)
        words = pa.concat_arrays(
            [self._words, to_binary_array(texts.data, boundaries)]
        ).dictionary_encode()
        new_ids = pa.array(
            map(self._ids_of, words.dictionary[num_cached:].to_pylist()), pa.binary()
        )
        self._words, self._ids = words.dictionary, pa.concat_arrays(
            [self._ids, new_ids]
        )
        ids, offsets = flatten_bytes(self._ids.take(words.indices[num_cached:]))
        use_counts = np.bincount(
            words.indices[num_cached:].to_numpy(), minlength=len(self._words)
        )
        use_counts[:num_cached] += self._uses
        self._uses = use_counts
        if self._remembered_bytes() > REMEMBERED_BYTES:
            self._forget_rare_words()
        return (
            ids.view(TOKEN),
            offsets[np.searchsorted(boundaries, texts.bounds)] // TOKEN.itemsize,
        )

    def _remembered_bytes(self) -> int:
        return self._words.nbytes + self._ids.nbytes

    def _forget_rare_words(self) -> None:
        """Halve all use counts and evict words that reach zero, until the cache is at most half full."""
        while len(self._words) and self._remembered_bytes() > REMEMBERED_BYTES // 2:
            retained = np.flatnonzero(self._uses > 1)
            self._words, self._ids, self._uses = (
                self._words.take(retained),
                self._ids.take(retained),
                self._uses[retained] // 2,
            )

    def _ids_of(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if (
            self._by_word
            and text.removeprefix(" ").isalpha()
            and (text.isascii() or max(text) < _END_OF_OLD_SCRIPTS)
        ):
            # Skip the pre-tokenizer: it would not split a run of letters, and it is slower than the model itself.
            byte_level_text, _ = codecs.charmap_decode(word, "strict", _BYTE_ALPHABET)
            ids = [token.id for token in self._model.tokenize(byte_level_text)]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return this Python worker's shared encoder, so its word cache is reused across tasks."""
    return Encoder(definition)


def _splits_at_spaces(definition: dict) -> bool:
    """Check for plain byte-level pre-tokenization, where no token has whitespace after a non-whitespace character."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    # Added tokens must be tags such as <|end|>, which cannot span a word boundary or occur in a run of letters.
    only_tags = all(
        re.fullmatch(r"<[\w|/]+>", token["content"])
        and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
        for token in definition.get("added_tokens", ())
    )
    return (
        is_byte_level
        and only_tags
        and not (pre_tokenizer["add_prefix_space"] or definition.get("normalizer"))
    )


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    """Return the byte offsets at which texts can be split without changing their tokenization.

    These are text boundaries, ASCII whitespace after a known non-whitespace character, and commas
    and periods after a-z.
    """
    data = texts.data[: texts.size]
    is_non_space = data - np.uint8(0x21) < 0x5E
    # Classify by UTF-8 lead byte: all non-ASCII whitespace is below U+00C0 or between U+1000 and U+3FFF.
    is_non_space[1:] |= data[:-1] - np.uint8(0xC3) < 0x1D
    is_non_space[2:] |= (data[:-2] == 0xE0) | (data[:-2] - np.uint8(0xE4) < 0x0C)
    is_boundary = np.zeros(texts.size + 1, bool)
    is_boundary[1:-1] = is_non_space[:-1] & is_space(data[1:])
    is_boundary[1:-1] |= (data[:-1] - np.uint8(ord("a")) < 26) & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)
