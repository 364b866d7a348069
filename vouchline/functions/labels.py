"""Normalisation of labels with inconsistent case and whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    expr,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    transform,
    try_element_at,
)

from vouchline.functions.columns import ColumnOrName, as_column, quote_text
from vouchline.schema import KNOWN_LABELS

# All Unicode whitespace, up to the ideographic space (U+3000). Spark's ``trim`` removes only the ASCII space.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_COMMON_SPELLINGS_SQL = ", ".join(
    f"{quote_text(spelling)}, {quote_text(label)}"
    for label in KNOWN_LABELS
    for spelling in (label, label.upper())
)


def _lookup_common_label(text: Column) -> Column:
    """Map a common spelling to its canonical label, or null. Nearly all values match and skip the slower regex path."""
    return try_element_at(expr(f"map({_COMMON_SPELLINGS_SQL})"), text)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(as_column(text), lit(WHITE_SPACE))


def strip_or_empty(text: ColumnOrName) -> Column:
    """Apply ``strip`` and replace null with the empty string, which matches no label in comparisons."""
    return coalesce(strip(text), lit(""))


def title_case(text: ColumnOrName) -> Column:
    """Capitalise the first letter of each run of letters and lowercase the rest: ``Re-Entry``, ``B2B``, ``O'Neil``."""
    text = as_column(text)
    return coalesce(_lookup_common_label(text), _capitalize_runs(text))


def tidy(text: ColumnOrName) -> Column:
    """Normalise a label by stripping and title-casing it, so that its variants group together."""
    text = as_column(text)
    return coalesce(_lookup_common_label(text), _capitalize_runs(strip(text)))


def label_is(text: ColumnOrName, *labels: str) -> Column:
    """Check whether the text is one of ``labels``, ignoring case and surrounding whitespace. Never returns null."""
    text = as_column(text)
    return lower(coalesce(_lookup_common_label(text), strip_or_empty(text))).isin(
        [label.lower() for label in labels]
    )


def _capitalize_runs(text: Column) -> Column:
    # ``initcap`` treats only spaces as word boundaries, so apply it to each run of letters separately.
    runs = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(runs, lambda run: initcap(run)), "")
