"""Tests for learning sentence-level toxicity from document-level labels. The insults are made-up nonsense words."""

from dataclasses import replace

import pytest

from tests.llm.corpora import (
    TextGenerator,
    to_multiset,
    create_documents_df,
    edge_case_documents,
)
from tests.sample_data import create_df
from vouchline.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ("zorgwit", "Ötzblub", "vrexling", "vrexard", "vrexoid")


def generate_labelled_documents(
    seed: int, count: int
) -> list[tuple[int, str, str | None]]:
    """Return ``(doc_id, text, toxic_sentence)`` rows. Every fourth document has a toxic sentence; the rest have None."""
    generator, rows = TextGenerator(seed), []
    for doc_id in range(count):
        toxic_sentence = (
            None
            if doc_id % 4
            else f"{' '.join(generator.words(4))} {generator.choice(INSULTS)} {generator.words(1)[0]}!"
        )
        rows.append(
            (
                doc_id,
                f"{generator.prose(generator.randrange(200))}. {toxic_sentence or ''} {generator.prose(30)}",
                toxic_sentence,
            )
        )
    return rows


@pytest.fixture(scope="module")
def training(spark):
    rows = generate_labelled_documents(8, 400)
    labels = [(doc_id, int(bool(toxic_sentence))) for doc_id, _, toxic_sentence in rows]
    # Add null, duplicate, conflicting, incorrect and unmatched labels.
    labels += [
        (None, 1),
        (2, None),
        (3, 0),
        (4, 0),
        (5, 1),
        (77_777, 1),
        (9000, 0),
        (9008, 0),
    ]
    return create_documents_df(
        spark, [*(row[:2] for row in rows[1:]), *edge_case_documents()]
    ), create_df(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity(*training)


def test_classifies_unseen_documents_and_locates_toxic_sentences(spark, model):
    rows = generate_labelled_documents(9, 200)
    for row in score_toxicity(
        create_documents_df(spark, [row[:2] for row in rows]), model
    ).collect():
        toxic_sentence = rows[row.doc_id][2]
        flagged_sentences = [
            row.text.encode()[start:end].decode()
            for start, end, _ in row.toxic_sentences
        ]
        assert (row.score >= THRESHOLD, flagged_sentences) == (
            (True, [toxic_sentence]) if toxic_sentence else (False, [])
        )


def test_scores_combine_as_noisy_or_and_generalize_to_word_variants(spark, model):
    texts = [
        "",
        "A vrexissimo.",
        "A vrexissimo. A VREXISSIMO.",
        TextGenerator(10).prose(50_000) + "öTZBLUB",
    ]
    scored = (
        score_toxicity(create_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    empty, one_insult, two_insults, trailing_insult = scored
    sentence_score = one_insult.toxic_sentences[0].score
    assert 1 - two_insults.score == pytest.approx(
        (1 - empty.score) * (1 - sentence_score) ** 2
    )
    assert min(one_insult.score, trailing_insult.score) >= THRESHOLD


def test_long_clean_document_is_not_toxic(spark, model):
    long_text = "Nothing happens here. " * 100_000
    docs_df = create_documents_df(
        spark, [(1, long_text), (2, f"{long_text} What a zorgwit.")]
    )
    assert [
        row.doc_id for row in drop_toxic(docs_df, replace(model, bias=-8.0)).collect()
    ] == [1]


def test_learns_insult_that_only_cooccurs_with_other_insults(spark):
    rows = generate_labelled_documents(11, 200)
    texts = [
        (doc_id, text if doc_id % 20 else f"{text}. You quimbat.")
        for doc_id, text, _ in rows
    ]
    labels_df = create_df(
        spark,
        [(doc_id, int(bool(toxic_sentence))) for doc_id, _, toxic_sentence in rows],
        LABELS_SCHEMA,
    )
    model = train_toxicity(create_documents_df(spark, texts), labels_df)
    assert drop_toxic(
        create_documents_df(spark, [(1, "Such a quimbat.")]), model
    ).isEmpty()


def test_training_ignores_duplicate_and_oversized_documents(spark, training, model):
    docs_df, labels_df = training
    duplicate_text = generate_labelled_documents(8, 400)[8][1]
    extra_rows = [
        *((doc_id, duplicate_text) for doc_id in range(1000, 1300)),
        (2000, "la " * 2**19),
    ]
    extra_labels_df = create_df(
        spark, [(doc_id, 1) for doc_id, _ in extra_rows], LABELS_SCHEMA
    )
    assert (
        train_toxicity(
            docs_df.union(create_documents_df(spark, extra_rows)),
            labels_df.union(extra_labels_df),
            max_bytes=2**21,
        )
        == model
    )


def test_edge_case_documents_are_scored_and_kept_unchanged(spark, model):
    docs_df = create_documents_df(spark, edge_case_documents())
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert len(scores) == docs_df.count() and all(
        0 <= score < THRESHOLD for score in scores
    )
    assert to_multiset(
        drop_toxic(
            docs_df.union(create_documents_df(spark, [(1, "zorgwit")])), model
        ).collect()
    ) == to_multiset(docs_df.collect())


def test_empty_training_set_yields_model_that_flags_nothing(spark, training):
    docs_df, labels_df = training
    assert (
        train_toxicity(create_documents_df(spark, []), labels_df)
        == train_toxicity(docs_df, labels_df, max_bytes=0)
        == ToxicityModel()
    )
    assert drop_toxic(docs_df, ToxicityModel()).count() == docs_df.count()
    assert (
        score_toxicity(create_documents_df(spark, []), ToxicityModel()).collect() == []
    )


def test_single_class_labels_yield_no_features(training):
    docs_df, labels_df = training
    assert (
        train_toxicity(
            docs_df, labels_df.filter("toxic = 1"), max_documents=20
        ).features
        == ()
    )


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    assert ToxicityModel.load(spark, str(tmp_path / "model")) == model
