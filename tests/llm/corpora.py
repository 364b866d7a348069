"""Small synthetic corpora for tests, with deliberate edge cases."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from tests.sample_data import create_df

SYLLABLES = (
    "an",
    "ble",
    "çe",
    "do",
    "er",
    "fu",
    "gä",
    "hi",
    "jo",
    "ka",
    "lu",
    "me",
    "no",
    "pi",
    "ré",
    "su",
)
# Names that collide with the operators' intermediate or output columns, plus one that requires quoting.
CLASHING_COLUMNS = (
    "row",
    "bytes",
    "id_key",
    "text_key",
    "number",
    "node",
    "rank",
    "toxic",
    "length",
    "origin",
    "anchors",
    "removed_spans",
    "kept_text",
    "kept",
    "score",
    "ids",
    "n_words",
    "failure_bits",
    "_group",
    "a.b c",
)

type Document = tuple[int | None, str | None]


class TextGenerator(random.Random):
    """Generate random words and sentences."""

    def words(self, count: int) -> list[str]:
        return [
            "".join(self.choices(SYLLABLES, k=self.randint(1, 4))) for _ in range(count)
        ]

    def prose(self, count: int) -> str:
        return "".join(
            word + self.choices([" ", ", ", ". ", ".\n"], [20, 1, 2, 1])[0]
            for word in self.words(count)
        )

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split()
        for index in self.sample(range(len(words)), num_edits):
            words[index] = self.words(1)[0] + "x"
        return " ".join(words)


def edge_case_documents(first_id: int = 9000) -> list[Document]:
    """Return edge cases for ids and texts, along with duplicate rows.

    Covers null and duplicate ids, and null, empty, whitespace-only, periodic, unspaced and very long texts.
    """
    generator = TextGenerator(1)
    duplicate_text = generator.prose(120)
    null_id_text = generator.prose(90)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "no\xa0break \x1c\x00 <|endoftext|> it's 1234 \N{GRINNING FACE} e\N{COMBINING ACUTE ACCENT} ΟΔΟΣ İß\r\n\n  ",
        "la " * 400,
        "é" * 3000,
        "".join(chr(0x4E00 + generator.randrange(2000)) for _ in range(500)),
        generator.prose(60_000),
    ]
    edge_id_rows = [
        (0, generator.prose(80)),
        (0, generator.prose(80)),
        (-(2**63), generator.prose(70)),
    ]
    duplicate_rows = [
        (first_id - 1, duplicate_text),
        (first_id - 1, duplicate_text),
        (None, null_id_text),
        (None, null_id_text),
        (None, None),
    ]
    return [
        *enumerate(texts, first_id),
        *edge_id_rows,
        *duplicate_rows,
        (None, generator.prose(100)),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``, with extra columns to test for name collisions."""
    df = create_df(spark, rows, "doc_id bigint, text string").repartition(
        3, xxhash64("doc_id")
    )
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for comparisons that ignore order but count duplicates."""
    return Counter(map(tuple, rows))
