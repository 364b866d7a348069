"""Test closed syncmers against a reference implementation, including their spacing and context independence."""

from itertools import pairwise

import pytest
import xxhash
from pyspark.sql.functions import col

from tests.llm.corpora import TextGenerator, create_documents_df, edge_case_documents
from tests.sample_data import create_df
from vouchline.llm.syncmers import (
    SyncmerSelector,
    compute_alignment,
    fingerprint_documents,
    likeness,
)


def spark_hash(tokens: list[str]) -> int:
    value = 42
    for token in tokens:
        value = xxhash.xxh64_intdigest(token.encode(), value)
    return value - 2**64 * (value >= 2**63)


def closed_syncmer_positions(tokens: list[str], k: int, s: int) -> list[int]:
    smer_hashes = [
        spark_hash(tokens[start : start + s]) for start in range(len(tokens) - s + 1)
    ]
    kmers = (
        smer_hashes[start : start + k - s + 1] for start in range(len(tokens) - k + 1)
    )
    return [
        start for start, kmer in enumerate(kmers) if min(kmer) in (kmer[0], kmer[-1])
    ]


@pytest.mark.parametrize(("k", "s"), [(5, 2), (8, 3), (2, 1)])
def test_anchors_match_reference_closed_syncmers(spark, k, s):
    generator = TextGenerator(4)
    texts = [generator.prose(count) for count in (*range(12), 500)] + ["tie " * 20]
    for row in fingerprint_documents(
        create_documents_df(spark, enumerate(texts)), SyncmerSelector(k, s)
    ).collect():
        positions = [anchor.position for anchor in row.anchors]
        assert positions == (closed_syncmer_positions(row.text.split(), k, s) or [0])
        assert all(
            current - previous <= k - s for previous, current in pairwise(positions)
        )
        assert row.fingerprint == sorted({anchor.hash for anchor in row.anchors})


def test_anchors_are_context_independent_and_alignment_finds_offset(spark):
    generator = TextGenerator(5)
    passage = generator.prose(100)
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E40)))
    pairs = [
        (passage, generator.prose(37) + passage + generator.prose(63)),
        (cjk_text, cjk_text[9:]),
        (passage, passage),
        (passage, generator.prose(100)),
        (None, ""),
    ]
    selector = SyncmerSelector()
    text_cols = (col("left"), col("right"))
    fingerprints = list(map(selector.fingerprint, text_cols))
    anchors = map(selector.anchors, text_cols)
    df = create_df(spark, pairs, "left string, right string").select(
        *fingerprints, likeness(*fingerprints), compute_alignment(*anchors)
    )
    embedded, truncated, identical, unrelated, empty = df.toDF(
        "left", "right", "likeness", "found"
    ).collect()
    assert set(embedded.left) < set(embedded.right) and 0.4 < embedded.likeness < 0.6
    assert embedded.found == (37, len(embedded.left))
    assert truncated.found.shift == -9
    assert identical.likeness == empty.likeness == 1 and identical.found.shift == 0
    assert unrelated.likeness == 0 and unrelated.found is None


def test_fingerprints_edge_cases_without_python_udf(spark, capsys):
    rows = edge_case_documents()
    fingerprints_df = fingerprint_documents(create_documents_df(spark, rows))
    fingerprints_df.explain()
    assert "Python" not in capsys.readouterr().out
    actual = fingerprints_df.collect()
    pairs = {((row.text or "").strip(), tuple(row.fingerprint)) for row in actual}
    assert len(actual) == len(rows) and len(pairs) == len(dict(pairs)) == len(
        {fingerprint for _, fingerprint in pairs}
    )
    assert fingerprint_documents(create_documents_df(spark, [])).collect() == []
