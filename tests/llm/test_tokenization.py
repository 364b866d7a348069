"""Tests comparing the cached word encoder and the chunked encoder with whole-text encoding by the tokenizers library."""

import json
import sys
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    TextGenerator,
    to_multiset,
    create_documents_df,
    edge_case_documents,
)
from tests.sample_data import create_df
from vouchline.llm.chunked_bpe import (
    split_into_chunks,
    decode_documents,
    encode_chunk,
    encode_documents,
    join_chunks,
)
from vouchline.llm.text_arrays import Texts
from vouchline.llm.tokenization import (
    BYTE_BPE,
    WORD_BPE,
    CachedWordEncoder,
    pack_ids,
    tokenizer_path,
)

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\N{IDEOGRAPHIC SPACE}\N{MONGOLIAN VOWEL SEPARATOR}\N{COMBINING ACUTE ACCENT}.,!'<|>1ÀÿßİΣ×",
    *(
        "  ",
        "'s",
        "'ll",
        "the",
        "Re",
        "ing",
        "<|endoftext|>",
        "<|startoftext|>",
        "\N{GRINNING FACE}",
    ),
]
FRAGMENT_LISTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoder(name: str) -> CachedWordEncoder:
    return CachedWordEncoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=400)
@given(FRAGMENT_LISTS, st.sampled_from([WORD_BPE, BYTE_BPE]))
def test_cached_word_encoding_matches_reference(fragments, name):
    assert encoder(name).encode("".join(fragments)) == pack_ids(
        reference_token_ids(name, "".join(fragments))
    )


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_whitespace_and_latin_character_splitting_matches_reference(name):
    assert encoder(name).keeps_spaces or encoder(name).drops_spaces
    for char in (
        chr(code)
        for code in range(sys.maxunicode)
        if code < 0x250 or chr(code).isspace()
    ):
        text = f"a{char} \n{char}\nB{char}c{char}{char} "
        assert encoder(name).encode(text) == pack_ids(reference_token_ids(name, text))


def test_full_cache_stays_bounded_and_retains_earliest_words(monkeypatch):
    monkeypatch.setattr("vouchline.llm.tokenization.MAX_CACHED_WORDS", 40)
    word_encoder = CachedWordEncoder(library(WORD_BPE).to_str())
    text = f"first {TextGenerator(17).prose(500)}"
    assert word_encoder.encode(text) == pack_ids(reference_token_ids(WORD_BPE, text))
    assert len(word_encoder) <= 40 and "first" in word_encoder


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_cache_stores_only_base_words_after_variant_limit(monkeypatch, name):
    monkeypatch.setattr("vouchline.llm.tokenization.VARIANTS_CACHED_UNTIL", 10)
    word_encoder = CachedWordEncoder(library(name).to_str())
    for text in ("early,", TextGenerator(18).prose(50), "late,", "late,", "Late!"):
        assert word_encoder.encode(text) == pack_ids(reference_token_ids(name, text))
    assert {"early,", "late"} <= word_encoder.keys() and not {
        "late,",
        "Late!",
    } & word_encoder.keys()


def test_unsupported_tokenizer_falls_back_to_whole_text_or_raises(spark, tmp_path):
    config = json.loads(library(BYTE_BPE).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    assert CachedWordEncoder(json.dumps(config)).encode("a\nb") == pack_ids(
        reference_token_ids(BYTE_BPE, " a\nb")
    )
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="other.json"):
        encode_documents(create_documents_df(spark, []), str(tmp_path / "other.json"))


@settings(deadline=None, max_examples=400)
@given(st.lists(FRAGMENT_LISTS.map("".join).filter(bool), max_size=6))
def test_join_chunks_matches_reference_for_any_chunk_boundaries(chunks):
    ids, _ = join_chunks(
        encoder(BYTE_BPE), [encode_chunk(encoder(BYTE_BPE), chunk) for chunk in chunks]
    )
    assert ids == pack_ids(reference_token_ids(BYTE_BPE, "".join(chunks)))


def test_chunk_boundaries_are_content_defined():
    generator = TextGenerator(11)
    passage = generator.prose(2000)
    standalone_chunks, embedded_chunks = (
        split_into_chunks(Texts.of(pa.array([text])), 64).to_arrow().to_pylist()
        for text in (passage, generator.prose(33) + passage + generator.prose(9))
    )
    assert len(standalone_chunks) > 100 and set(standalone_chunks[2:-1]) < set(
        embedded_chunks
    )


@pytest.mark.parametrize("mean_chunk_bytes", [4, 512])
def test_document_encoding_and_decoding_match_reference(spark, mean_chunk_bytes):
    generator = TextGenerator(12)
    passage = generator.prose(1000)
    rows = [
        *((doc_id, generator.prose(doc_id) + passage) for doc_id in range(1, 9)),
        *edge_case_documents(),
    ]
    actual = encode_documents(
        create_documents_df(spark, rows),
        tokenizer_path(BYTE_BPE),
        mean_chunk_bytes,
        True,
    ).collect()
    expected = [
        (doc_id, pack_ids(reference_token_ids(BYTE_BPE, text)), text or "", "extra")
        for doc_id, text in rows
    ]
    assert to_multiset(
        (row.doc_id, row.ids, row.decoded, row.bytes) for row in actual
    ) == to_multiset(expected)
    rows_with_passage = [row for row in actual if passage in (row.text or "")]
    assert all(
        row.n_reused_chunks > row.n_chunks / 2 and row.n_repaired_joins > 0
        for row in rows_with_passage
    )


def test_decoding_arbitrary_ids_matches_reference(spark):
    rng = TextGenerator(13)
    id_lists = [
        [],
        [50256, 99_999, 0],
        *(rng.choices(range(size), k=40) for size in (256, 50257) for _ in range(20)),
    ]
    ids_df = create_df(
        spark, [*((pack_ids(ids),) for ids in id_lists), (None,)], "ids binary"
    )
    decoded = [
        row.decoded
        for row in decode_documents(ids_df, tokenizer_path(BYTE_BPE)).collect()
    ]
    assert decoded == [
        *library(BYTE_BPE).decode_batch(id_lists, skip_special_tokens=False),
        "",
    ]


def test_encode_documents_handles_empty_input(spark):
    assert (
        encode_documents(
            create_documents_df(spark, []), tokenizer_path(BYTE_BPE)
        ).collect()
        == []
    )
