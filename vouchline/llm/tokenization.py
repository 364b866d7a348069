"""Tokenization that matches the ``tokenizers`` library exactly, with a per-word cache to avoid re-encoding words.

Token ids are packed into binary values as little-endian unsigned 32-bit integers, so Spark can shuffle, slice and
hash them without per-element overhead.
"""

import json
import os
import re
import struct
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from vouchline.llm.text_arrays import Texts

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
ID_BYTES = 4

# Limits each worker's cache to about 60 MB.
MAX_CACHED_WORDS = 340_000
# Capitalised or punctuated variants are cheap to rebuild from their parts, so only the early, common ones are cached.
VARIANTS_CACHED_UNTIL = 200_000
MAX_CACHED_WORD_LENGTH = 40

# Byte-level BPE maps printable Latin-1 bytes to themselves and all other bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
]
BYTE_TO_CODEPOINT = {byte: byte for byte in range(256)} | {
    byte: 256 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)
}

# Characters with the Unicode White_Space property.
_WHITESPACE_CHARS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACED_WORD_RE = re.compile(
    f"[{_WHITESPACE_CHARS}]*[^{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+"
)
# Latin-1 letters followed by punctuation. Both configs below pre-tokenize such a word into just these two groups.
_PLAIN_WORD_RE = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;?]*)")

# Two common [normalizer, pre-tokenizer] configs in which no token spans a word and the whitespace after it.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SPACE_PRESERVING_CONFIG = [None, _BYTE_LEVEL | {"use_regex": True}]
_SPACE_NORMALIZING_CONFIG = [
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            _BYTE_LEVEL | {"use_regex": False},
        ],
    },
]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of tokenizer file ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory, name))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's contents (a few MB regardless of corpus size) so executors need no local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def unpack_ids(packed: pa.Array) -> pa.Array:
    """Convert a binary column of packed token ids to lists of integers."""
    ids = Texts.of(packed)
    return pa.ListArray.from_arrays(
        (ids.offsets // ID_BYTES).astype(np.int32), ids.data.view("<i4")
    )


def decode_utf8(column: pa.Array) -> list[str]:
    """Decode a binary column as UTF-8, replacing invalid bytes with U+FFFD."""
    return [content.decode(errors="replace") for content in column.to_pylist()]


class CachedWordEncoder(dict):
    """A tokenizer that caches packed token ids per word. Falls back to encoding whole texts for unrecognised configs."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._merge = self.tokenizer.model.tokenize
        config = json.loads(definition)
        is_splittable = not config["model"].get("dropout") and all(
            map(_is_context_independent, config["added_tokens"])
        )
        preprocessing_config = [config["normalizer"], config["pre_tokenizer"]]
        self.keeps_spaces = (
            is_splittable and preprocessing_config == _SPACE_PRESERVING_CONFIG
        )
        self.drops_spaces = (
            is_splittable and preprocessing_config == _SPACE_NORMALIZING_CONFIG
        )

    def split(self, text: str) -> list[str]:
        """Split ``text`` into pieces that can be encoded independently."""
        if self.keeps_spaces:
            return _SPACED_WORD_RE.findall(text)
        return text.replace("\n", " ").split(" ") if self.drops_spaces else [text]

    def encode(self, text: str) -> bytes:
        return self.encode_pieces(self.split(text))

    def encode_pieces(self, pieces: list[str]) -> bytes:
        return b"".join(map(self.__getitem__, pieces))

    def __missing__(self, word: str) -> bytes:
        plain_match = (
            _PLAIN_WORD_RE.fullmatch(word)
            if self.keeps_spaces or self.drops_spaces
            else None
        )
        if not plain_match:
            ids = pack_ids(self.tokenizer.encode(word, add_special_tokens=False).ids)
        elif (
            base_word := plain_match[1].lower() if self.drops_spaces else plain_match[1]
        ) != word:
            ids = self[base_word] + self[plain_match[2]]
            if len(self) >= VARIANTS_CACHED_UNTIL:
                return ids
        else:
            byte_level_word = (
                word.encode().decode("latin-1").translate(BYTE_TO_CODEPOINT)
            )
            ids = pack_ids([token.id for token in self._merge(byte_level_word)])
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= MAX_CACHED_WORDS:
                # Evict the newest entries: common words are cached early, so these are the least likely to be reused.
                for _ in range(MAX_CACHED_WORDS // 4):
                    self.popitem()
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> CachedWordEncoder:
    """Return this worker process's encoder, which is reused across tasks."""
    return CachedWordEncoder(definition)


def encode_texts(definition: Broadcast, end_id: int, texts: pa.Array) -> pa.Array:
    """Encode each text in a binary column as packed token ids, followed by ``end_id``."""
    encoder = word_encoder(definition.value)
    packed_end_id = pack_ids([end_id])
    return pa.array(
        [encoder.encode(text) + packed_end_id for text in decode_utf8(texts)],
        pa.binary(),
    )


def _is_context_independent(added_token: dict) -> bool:
    """Return whether a special token has a form like ``<|name|>`` and matches regardless of the surrounding text."""
    bracket_match = re.fullmatch(r"<\S*>", added_token["content"])
    return bool(bracket_match) and not any(
        added_token[option] for option in ("lstrip", "rstrip", "single_word")
    )
