"""Byte-level BPE that caches the encoding of text shared across documents.

Texts are split by content-defined chunking: a rolling hash picks boundaries that depend only on the preceding bytes, so
a passage yields the same chunks wherever it occurs. Spark counts chunks across the corpus, encodes those that save the
most work once, and broadcasts them. All other chunks are encoded on demand and cached per task.

A chunk boundary may fall inside a word, in which case the concatenated chunk ids differ from those of the full text.
The text around each boundary is therefore re-encoded out to the nearest word end followed by whitespace, which no token
spans. The re-encoded span extends through any chunk that has no such position.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from vouchline.llm.documents import text_bytes, with_struct_fields
from vouchline.llm.execution import map_slices, sliced_udf
from vouchline.llm.text_arrays import RollingHash, Texts
from vouchline.llm.tokenization import (
    BYTE_TO_CODEPOINT,
    CachedWordEncoder,
    broadcast_tokenizer,
    decode_utf8,
    word_encoder,
)

MEAN_CHUNK_BYTES = 512
# Together these cap the broadcast cache, and each task's local cache, at 16 MiB of text plus its token ids.
MAX_CACHED_CHUNKS = 8192
MAX_CACHED_CHUNK_BYTES = 2048

_HASH_WINDOW_BYTES = 16
_COUNT_COLUMNS = ("n_chunks", "n_reused_chunks", "n_repaired_joins")


class EncodedChunk(NamedTuple):
    """An encoded chunk. Only its first and last word can change at a boundary; ``tail`` is None for a one-word chunk."""

    head: str
    head_ids: bytes
    body_ids: bytes
    tail: str | None
    tail_ids: bytes


def encode_documents(
    docs: DataFrame,
    tokenizer_file: str,
    mean_chunk_bytes: int = MEAN_CHUNK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Add an ``ids`` column, packed as in ``tokenization`` and identical to the tokenizer's output for the full text.

    Also adds ``n_chunks``, ``n_repaired_joins`` and ``n_reused_chunks``; only the last depends on other rows. With
    ``round_trip``, the same task also decodes the ids into ``decoded``. Null or empty text produces no ids. Duplicate
    rows get identical ids. Null document ids and all other columns pass through.
    """
    spark = docs.sparkSession
    definition = _broadcast_byte_level_tokenizer(spark, tokenizer_file)
    shared_cache = spark.sparkContext.broadcast(
        _encode_shared_chunks(docs, definition, mean_chunk_bytes)
    )
    fields = [
        "ids binary",
        *(f"{name} long" for name in _COUNT_COLUMNS),
        *["decoded string"] * round_trip,
    ]
    encoder = _TaskEncoder(definition, shared_cache, mean_chunk_bytes, round_trip)
    return with_struct_fields(
        docs, sliced_udf(spark, encoder, f"struct<{', '.join(fields)}>")(text_bytes())
    )


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode the packed ``ids`` into a ``decoded`` column, keeping special tokens.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    definition = _broadcast_byte_level_tokenizer(
        encoded_df.sparkSession, tokenizer_file
    )
    decode_udf = sliced_udf(
        encoded_df.sparkSession, partial(_decode_batch, definition), "string"
    )
    return encoded_df.withColumn("decoded", decode_udf(coalesce("ids", lit(b""))))


def split_into_chunks(texts: Texts, mean_bytes: int) -> Texts:
    """Split ``texts`` into non-empty, content-defined chunks on UTF-8 character boundaries."""
    hashes = RollingHash(texts.data).of_every(_HASH_WINDOW_BYTES)[:-1]
    boundaries = (
        np.flatnonzero(hashes <= np.uint64((2**64 - 1) // mean_bytes))
        + _HASH_WINDOW_BYTES
    )
    offsets_in_text = (
        boundaries
        - texts.offsets[np.searchsorted(texts.offsets, boundaries, side="right") - 1]
    )
    boundaries = boundaries[
        (offsets_in_text >= _HASH_WINDOW_BYTES) & (texts.data[boundaries] >> 6 != 0b10)
    ]
    # Enforce a minimum gap, since periodic text could otherwise be split at every byte.
    boundaries = boundaries[
        np.diff(boundaries, prepend=0) >= min(_HASH_WINDOW_BYTES, mean_bytes // 8)
    ]
    return Texts(texts.data, np.union1d(boundaries, texts.offsets))


def encode_chunk(encoder: CachedWordEncoder, chunk: str) -> EncodedChunk:
    head, *rest = encoder.split(chunk)
    if not rest:
        return EncodedChunk(head, encoder[head], b"", None, b"")
    return EncodedChunk(
        head,
        encoder[head],
        encoder.encode_pieces(rest[:-1]),
        rest[-1],
        encoder[rest[-1]],
    )


def join_chunks(
    encoder: CachedWordEncoder, chunks: list[EncodedChunk]
) -> tuple[bytes, int]:
    """Return the token ids of the concatenated ``chunks`` and the number of boundaries where re-encoding changed them."""
    ids, num_repairs = [], 0
    boundary_parts, boundary_ids = [], []
    end_of_text = EncodedChunk("", b"", b"", "", b"")
    for chunk in (*chunks, end_of_text):
        boundary_parts.append(chunk.head)
        boundary_ids.append(chunk.head_ids)
        if chunk.tail is not None:
            reencoded_ids = encoder.encode("".join(boundary_parts))
            num_repairs += reencoded_ids != b"".join(boundary_ids)
            ids += reencoded_ids, chunk.body_ids
            boundary_parts = [chunk.tail]
            boundary_ids = [chunk.tail_ids]
    return b"".join(ids), num_repairs


class _TaskEncoder:
    """Encodes slices of a text column using the broadcast chunk cache and a task-local cache."""

    def __init__(
        self,
        definition: Broadcast,
        shared_cache: Broadcast,
        mean_bytes: int,
        round_trip: bool,
    ):
        self._definition = definition
        self._shared = shared_cache
        self._mean_bytes = mean_bytes
        self._round_trip = round_trip
        self._met: dict[bytes, EncodedChunk] = {}

    def __call__(self, column: pa.Array) -> pa.Array:
        encoder = word_encoder(self._definition.value)
        shared_cache = self._shared.value
        texts = Texts.of(column)
        raw_chunks = split_into_chunks(texts, self._mean_bytes)
        chunks, cumulative_hits = [], [0]
        for content in raw_chunks.to_arrow().to_pylist():
            cached = shared_cache.get(content) or self._met.get(content)
            cumulative_hits.append(cumulative_hits[-1] + bool(cached))
            chunks.append(cached or self._learn(encoder, content))

        doc_offsets = np.searchsorted(raw_chunks.offsets, texts.offsets)
        ids, repair_counts = zip(
            *(
                join_chunks(encoder, chunks[start:end])
                for start, end in zip(doc_offsets, doc_offsets[1:])
            )
        )
        counts = (
            np.diff(doc_offsets),
            np.diff(np.take(cumulative_hits, doc_offsets)),
            repair_counts,
        )
        fields = {"ids": pa.array(ids, pa.binary())} | {
            n: pa.array(c, pa.int64()) for n, c in zip(_COUNT_COLUMNS, counts)
        }
        if self._round_trip:
            fields["decoded"] = _decode_batch(self._definition, fields["ids"])
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _learn(self, encoder: CachedWordEncoder, content: bytes) -> EncodedChunk:
        chunk = encode_chunk(encoder, content.decode(errors="replace"))
        if len(content) <= MAX_CACHED_CHUNK_BYTES:
            if len(self._met) >= MAX_CACHED_CHUNKS:
                self._met.clear()
            self._met[content] = chunk
        return chunk


def _broadcast_byte_level_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    definition = broadcast_tokenizer(spark, path)
    if not word_encoder(definition.value).keeps_spaces:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


def _encode_shared_chunks(
    docs: DataFrame, definition: Broadcast, mean_bytes: int
) -> dict[bytes, EncodedChunk]:
    """Encode the chunks whose reuse saves the most bytes. Ranking shuffles only chunk hashes, not their content."""

    def hash_chunks(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
        chunks = split_into_chunks(Texts.of(batch["bytes"]), mean_bytes)
        digests = RollingHash(chunks.data).of(chunks.offsets[:-1], chunks.offsets[1:])
        return digests.view(np.int64), chunks.to_arrow()

    def compute_chunk_sizes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        digests, chunks = hash_chunks(batch)
        yield pa.record_batch({"digest": digests, "size": pc.binary_length(chunks)})

    texts_df = docs.select(text_bytes().alias("bytes"))
    top_chunks_df = (
        map_slices(texts_df, "bytes", compute_chunk_sizes, "digest long, size long")
        .filter(col("size") <= MAX_CACHED_CHUNK_BYTES)
        .groupBy("digest")
        .agg(expr("sum(size) - max(size) AS saved"))
        .filter("saved > 0")
        .orderBy(desc("saved"), "digest")
        .limit(MAX_CACHED_CHUNKS)
    )
    top_digests = np.array([row.digest for row in top_chunks_df.collect()], np.int64)

    def filter_top_chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        digests, chunks = hash_chunks(batch)
        yield pa.record_batch(
            {"bytes": chunks.filter(np.isin(digests, top_digests)).cast(pa.binary())}
        )

    def encode_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        columns = zip(
            *(encode_chunk(encoder, chunk) for chunk in decode_utf8(batch["bytes"]))
        )
        types = pa.string(), pa.binary(), pa.binary(), pa.string(), pa.binary()
        yield pa.record_batch(
            [batch["bytes"], *map(pa.array, columns, types)],
            ["bytes", *EncodedChunk._fields],
        )

    distinct_chunks_df = map_slices(
        texts_df, "bytes", filter_top_chunks, "bytes binary"
    ).distinct()
    schema = "bytes binary, head string, head_ids binary, body_ids binary, tail string, tail_ids binary"
    encoded_rows = (
        map_slices(distinct_chunks_df, "bytes", encode_batch, schema)
        .toArrow()
        .to_pylist()
    )
    return {row.pop("bytes"): EncodedChunk(**row) for row in encoded_rows}


@lru_cache(maxsize=1)
def _build_token_bytes_lookup(definition: str) -> pa.Array:
    """Build a lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
    char_to_byte = {
        chr(codepoint): byte for byte, codepoint in BYTE_TO_CODEPOINT.items()
    }
    vocabulary = word_encoder(definition).tokenizer.get_vocab()
    lookup = [b""] * (max(vocabulary.values()) + 2)
    for token, token_id in vocabulary.items():
        lookup[token_id] = (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
    return pa.array(lookup, pa.large_binary())


def _decode_batch(definition: Broadcast, packed: pa.Array) -> pa.Array:
    lookup = _build_token_bytes_lookup(definition.value)
    ids = Texts.of(packed)
    token_ids = ids.data.view("<u4")
    tokens = Texts.of(lookup.take(np.minimum(token_ids, len(lookup) - 1)))
    return pa.array(
        decode_utf8(
            Texts(
                tokens.data, tokens.offsets[ids.offsets // token_ids.itemsize]
            ).to_arrow()
        ),
        pa.string(),
    )
