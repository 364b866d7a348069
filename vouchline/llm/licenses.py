"""Detect the license of each file in a directory tree, from its own notice or the nearest ancestor's license file.

A *passage* is any sentence, line or paragraph containing a license keyword, or an entire license file. Each distinct
passage is converted to a sparse TF-IDF vector of unigrams and bigrams, then joined to the templates by term to compute
cosine similarity. IDF weights come from the templates, so a file's result does not depend on the rest of the corpus.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    get,
    greatest,
    inline,
    lit,
    log,
    log1p,
    lower,
    max_by,
    md5,
    monotonically_increasing_id,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
)

from vouchline.llm.documents import let, text, words
from vouchline.llm.execution import interim_tables, materialize
from vouchline.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from vouchline.operators.frames import create_literal_df
from vouchline.operators.joins import skew_aware_join, broadcast_if_small

MIN_SIMILARITY = 0.7
# Assigned to a license file that matches no template. It overrides licenses from ancestor directories.
UNKNOWN_LICENSE = "NOASSERTION"

LICENSE_FILE_PATTERN = r"(?i)^(un)?(licen[cs]e|copying)([-_][^.]*)?(\.(txt|md|rst))?$"
# A passage is a match candidate if it contains one of these keywords (case-insensitive).
LICENSE_KEYWORDS = (
    "licen",
    "rights",
    "copyright",
    "permission",
    "distribut",
    "public domain",
    "released under",
)

# A version number or a word.
_TERM_PATTERN = r"\p{N}++(?:\.\p{N}++)*+|[\p{L}\p{N}]+"
# One or more lines with no letters or digits, such as blank lines and bare comment markers.
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*\n"
_SENTENCE_BREAK_PATTERN = r"[.!?]\s+"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the license of each row of ``files`` (``doc_id``, ``path``, ``text``) using (license, text) ``templates``.

    Returns ``doc_id``, ``path``, ``license``, its cosine ``similarity``, the ``license_path`` of the declaring file,
    and the ``origin``: ``notice``, ``license_file``, ``inherited`` or ``none``. A file's own notice takes precedence.

    Among multiple matches, a license ranks above "all rights reserved"; ties are broken by highest similarity, then by
    name and path. A file with null or empty text has no notice and inherits its license. A file with a null path
    neither inherits nor propagates a license. Duplicate rows and rows with null ids each produce an output row. Other
    columns are dropped.
    """
    spark = files.sparkSession
    path_parts = array_remove(
        array_remove(split(col("path").cast("string"), "/"), ""), "."
    )
    is_license_file = coalesce(
        try_element_at(path_parts, lit(-1)).rlike(LICENSE_FILE_PATTERN), lit(False)
    )
    with interim_tables(spark) as materialize_temp:
        parsed_df = materialize_temp(
            files.select(
                monotonically_increasing_id().alias("row"),
                "doc_id",
                col("path").cast("string"),
                F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))).alias(
                    "folder"
                ),
                is_license_file.alias("is_license_file"),
                _extract_passages(lower(text()), is_license_file).alias("passages"),
            )
        )
        passages_df = parsed_df.select(
            "row", explode("passages").alias("passage")
        ).withColumn("key", md5("passage"))
        template_vectors_df = materialize_temp(
            _build_template_vectors(spark, templates)
        )
        passage_matches_df = _match_templates(
            passages_df.select("key", "passage").distinct(),
            template_vectors_df,
            min_similarity,
        )
        file_matches_df = skew_aware_join(
            passages_df.drop("passage"), passage_matches_df, "key", "row"
        )
        best_match_df = file_matches_df.groupBy("row").agg(F.min("match").alias("own"))

        unknown_match = when(
            col("is_license_file"), _match_struct(lit(UNKNOWN_LICENSE), lit(0.0))
        )
        declared_license = coalesce("own", unknown_match).withField(
            "license_path", col("path")
        )
        scored_df = materialize(
            parsed_df.drop("passages")
            .join(best_match_df, "row", "left")
            .withColumn("own", declared_license)
        )
        inherited_df = materialize(
            _find_nearest_license_files(
                scored_df, materialize_temp(_explode_ancestors(scored_df))
            )
        )

    origin_expr = "CASE WHEN is_license_file THEN 'license_file' WHEN own IS NOT NULL THEN 'notice' "
    origin_expr += "WHEN above IS NOT NULL THEN 'inherited' ELSE 'none' END AS origin"
    license_exprs = [
        f"coalesce(own, above).{field} AS {field}"
        for field in ("license", "similarity", "license_path")
    ]
    return skew_aware_join(scored_df, inherited_df, "folder", "row").selectExpr(
        "doc_id", "path", *license_exprs, origin_expr
    )


def _extract_passages(lowercase_text: Column, is_license_file: Column) -> Column:
    def has_keyword(passage: Column) -> Column:
        return exists(
            lit(list(LICENSE_KEYWORDS)), lambda keyword: passage.contains(keyword)
        )

    def split_into_passages(content: Column) -> Column:
        segments = concat(
            *(
                split(content, delimiter)
                for delimiter in (
                    _SENTENCE_BREAK_PATTERN,
                    "\n",
                    _PARAGRAPH_BREAK_PATTERN,
                )
            )
        )
        candidates = when(
            has_keyword(content), F.filter(segments, has_keyword)
        ).otherwise(array())
        return array_distinct(
            array_compact(array_append(candidates, when(is_license_file, content)))
        )

    return let(lowercase_text, split_into_passages)


def _compute_term_frequencies(
    df: DataFrame, keys: list[str], text_col: Column
) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each unigram and bigram."""

    def append_bigrams(unigrams: Column) -> Column:
        bigrams = transform(
            unigrams, lambda word, i: concat(get(unigrams, i - 1), lit(" "), word)
        )
        return concat(unigrams, array_compact(bigrams))

    terms_df = df.select(
        *keys,
        explode(let(words(text_col, _TERM_PATTERN), append_bigrams)).alias("term"),
    )
    return terms_df.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _build_template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each ``term`` with its ``idf`` and its ``weights`` in the L2-normalized template vectors that contain it.

    Document frequency counts distinct *licenses*, not templates. IDF is scaled so the rarest terms have an ``idf`` of 1.
    """
    rows = [
        {"template": template_id, "license": name, "text": template_text}
        for template_id, (name, template_text) in enumerate(templates)
    ]
    num_licenses = len({name for name, _ in templates})
    doc_frequency = size(collect_set("license").over(Window.partitionBy("term")))
    weight = col("tf") * col("idf")
    templates_df = create_literal_df(
        spark, rows, "template int, license string, text string"
    )
    return (
        _compute_term_frequencies(templates_df, ["template", "license"], lower("text"))
        .withColumn(
            "idf", log1p(num_licenses / doc_frequency) / log1p(lit(num_licenses))
        )
        .withColumn(
            "weight",
            weight / sqrt(F.sum(weight * weight).over(Window.partitionBy("template"))),
        )
        .groupBy("term", "idf")
        .agg(collect_list(struct("template", "license", "weight")).alias("weights"))
    )


def _match_templates(
    passages_df: DataFrame, template_vectors_df: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best ``match`` for each passage that has one. Out-of-vocabulary terms get the maximum IDF."""
    weight = col("tf") * coalesce("idf", lit(1.0))
    return (
        _compute_term_frequencies(
            passages_df.repartition("key"), ["key"], col("passage")
        )
        .join(broadcast_if_small(template_vectors_df), "term", "left")
        .withColumn(
            "share",
            weight / sqrt(F.sum(weight * weight).over(Window.partitionBy("key"))),
        )
        .select("key", "share", inline("weights"))
        .groupBy("key", "template", "license")
        .agg(F.round(F.sum(col("share") * col("weight")), 6).alias("similarity"))
        .filter(col("similarity") >= min_similarity)
        .groupBy("key")
        .agg(F.min(_match_struct(col("license"), col("similarity"))).alias("match"))
    )


def _match_struct(license_name: Column, similarity: Column) -> Column:
    """Build a match struct ordered so that ``min`` selects the best match."""
    rank = (
        license_name.isin(ALL_RIGHTS_RESERVED, UNKNOWN_LICENSE).cast("int") * 2
        - similarity
    )
    return struct(
        rank.alias("rank"),
        license_name.alias("license"),
        similarity.alias("similarity"),
    )


def _explode_ancestors(scored_df: DataFrame) -> DataFrame:
    """Return one row per distinct ``folder`` and ``ancestor``, from the folder itself up to the root."""
    ancestors_expr = (
        "transform(sequence(0, size(folder)), depth -> slice(folder, 1, depth))"
    )
    folders_df = scored_df.select("folder").filter("folder IS NOT NULL").distinct()
    return folders_df.selectExpr("folder", f"explode({ancestors_expr}) AS ancestor")


def _find_nearest_license_files(
    scored_df: DataFrame, ancestors_df: DataFrame
) -> DataFrame:
    folder_licenses_df = (
        scored_df.filter("is_license_file")
        .groupBy(col("folder").alias("ancestor"))
        .agg(F.min("own").alias("own"))
    )
    return (
        skew_aware_join(ancestors_df, folder_licenses_df, "ancestor", "folder")
        .filter("own IS NOT NULL")
        .groupBy("folder")
        .agg(max_by("own", size("ancestor")).alias("above"))
    )
