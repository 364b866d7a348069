"""Test quality metrics against a pure-Python reference, and the filtering policies that use them."""

from collections import Counter

import pytest

from tests.llm.corpora import (
    TextGenerator,
    to_multiset,
    create_documents_df,
    edge_case_documents,
)
from vouchline.llm.quality_rules import (
    BASE_POLICY,
    PROSE_POLICY,
    RULE_BITS,
    apply_policy,
    compare_policies,
    filter_by_policy,
    compute_quality_metrics,
    rule_ablations,
)

TEXT_GENERATOR = TextGenerator(3)
TWENTY_FIVE_WORDS = TEXT_GENERATOR.words(25)
LONG_LINE = " ".join(word * 60 for word in TEXT_GENERATOR.words(2))
# (text, rules it is expected to fail)
CASES = [
    (TEXT_GENERATOR.prose(300), []),
    (" ".join(TEXT_GENERATOR.words(50)), []),
    (" ".join(TEXT_GENERATOR.words(49)), ["too_few_words"]),
    (" ".join([*TWENTY_FIVE_WORDS, *TEXT_GENERATOR.words(50), *TWENTY_FIVE_WORDS]), []),
    (
        " ".join([*TWENTY_FIVE_WORDS, *TEXT_GENERATOR.words(49), *TWENTY_FIVE_WORDS]),
        ["repeated_phrases"],
    ),
    (" | ".join(TEXT_GENERATOR.words(80)), ["many_symbols"]),
    (
        "\n".join(
            f"{LONG_LINE}\n{' '.join(TEXT_GENERATOR.words(120))}" for _ in range(9)
        ),
        ["repeated_lines"],
    ),
    (
        " ".join("".join(TEXT_GENERATOR.words(4)) for _ in range(60)),
        ["odd_word_length"],
    ),
    (TEXT_GENERATOR.prose(90).upper(), ["mostly_capitals"]),
    (TEXT_GENERATOR.prose(20).upper(), ["too_few_words", "mostly_capitals"]),
    (" ".join(map(str, range(1000, 1100))), ["few_letters"]),
]


def expected_metrics(text: str) -> tuple[int, ...]:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def cases(spark):
    return create_documents_df(spark, enumerate(text for text, _ in CASES))


@pytest.fixture(scope="module")
def ledger(cases):
    return compute_quality_metrics(cases)


def test_metrics_match_python_reference(spark):
    random_texts = [
        "".join(TEXT_GENERATOR.choices("ab#\n\r ", k=size)) for size in range(80)
    ]
    rows = [*enumerate(random_texts, 1), *edge_case_documents()]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = (
        compute_quality_metrics(create_documents_df(spark, rows))
        .select(*columns)
        .collect()
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, *expected_metrics(text or "")) for doc_id, text in rows
    )


def test_each_rule_sets_its_own_failure_bit(ledger):
    for row in apply_policy(ledger).collect():
        failed_rules = CASES[row.doc_id][1]
        assert (row.failed_rules, row.kept, row.failure_bits) == (
            failed_rules,
            not failed_rules,
            sum(map(RULE_BITS.get, failed_rules)),
        )


def test_filter_keeps_passing_rows_without_python_udf_or_shuffle(spark, cases, capsys):
    assert to_multiset(filter_by_policy(cases).collect()) == to_multiset(
        row for row in cases.collect() if not CASES[row.doc_id][1]
    )
    filter_by_policy(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    plan = capsys.readouterr().out
    assert (
        "Python" not in plan
        and "Exchange" not in plan
        and plan.count("regexp_extract_all") == 1
    )


def test_ablations_count_documents_recovered_by_disabling_each_rule(ledger):
    ablations = {row.rule: row[1:] for row in rule_ablations(ledger).collect()}
    assert ablations["too_few_words"] == (2, 1, 49, RULE_BITS["too_few_words"])
    assert ablations["mostly_capitals"] == (2, 1, 90, RULE_BITS["mostly_capitals"])
    base_ablations = {
        row.rule: row.regained_documents
        for row in rule_ablations(ledger, BASE_POLICY).collect()
    }
    assert base_ablations == {"too_few_words": 2, "repeated_phrases": 1}


def test_compares_policy_versions_from_metrics(ledger):
    changes = (
        compare_policies(ledger, BASE_POLICY, PROSE_POLICY).drop("words").collect()
    )
    assert to_multiset(changes) == to_multiset(
        [(True, True, 3), (True, False, 5), (False, False, 3)]
    )


def test_empty_input_returns_no_metrics(spark, tmp_path):
    metrics_df = compute_quality_metrics(
        create_documents_df(spark, []), str(tmp_path / "ledger")
    )
    assert (
        apply_policy(metrics_df).collect() == rule_ablations(metrics_df).collect() == []
    )
