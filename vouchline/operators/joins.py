"""Left joins that handle key skew on either side."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from vouchline.functions.columns import quote_name, quote_names
from vouchline.operators.distribution import (
    SLICE_ID,
    Distribution,
    HotKeys,
    Key,
    find_hot_keys,
    repartition_by_slice,
    get_key_columns,
)
from vouchline.schema import ROW_POS

MAX_BROADCAST_BYTES = 8 * 2**20

_LEFT_SALT = "_left_part"
_RIGHT_SALT = "_right_part"
_MATCHED = "_matched"


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: Key,
    *,
    also_on: tuple[str, ...] = (),
    hot: HotKeys | None = None,
    row_id: Key = ROW_POS,
    right_hot: HotKeys | None = None,
    right_row_id: Key = ROW_POS,
    null_safe: bool = False,
) -> DataFrame:
    """Left join ``left`` to ``right``, salting any given hot keys.

    Null keys never match unless ``null_safe`` is set. No broadcast hint is applied; Spark broadcasts a side
    when it measures it to be small.

    Rows of ``left`` with a ``hot`` key are salted by ``row_id``, which must distinguish them, and their matches
    are replicated to every salt bucket. ``right_hot`` and ``right_row_id`` do the same for ``right``.
    Adaptive query execution (AQE) handles neither case: it cannot split a join that reads an aggregate directly, nor
    the right side of a left join. ``also_on`` lists additional join keys that are not used to identify hot keys.
    """
    join_keys = [*get_key_columns(on), *also_on]
    output_cols = [
        *left.columns,
        *(name for name in right.columns if name not in join_keys),
    ]
    if hot:
        left, right = _add_salt(
            left, on, hot, row_id, _LEFT_SALT
        ), _replicate_for_salts(right, on, hot, _LEFT_SALT)
        join_keys.append(_LEFT_SALT)
    if right_hot:
        left = _replicate_for_salts(left, on, right_hot, _RIGHT_SALT)
        # A marker row in salt bucket 0 records that a hot key has matches, even if none of them hash to that bucket.
        markers = (
            right.filter(f"{right_hot.parts(on)} > 1")
            .selectExpr(*map(quote_name, join_keys))
            .distinct()
        )
        markers = markers.selectExpr("*", f"0 AS {_RIGHT_SALT}", f"false AS {_MATCHED}")
        right = _add_salt(right, on, right_hot, right_row_id, _RIGHT_SALT).withColumn(
            _MATCHED, lit(True)
        )
        right = right.unionByName(markers, allowMissingColumns=True)
        join_keys.append(_RIGHT_SALT)

    joined = (
        null_safe_join(left, right, tuple(join_keys), "left")
        if null_safe
        else left.join(right, join_keys, "left")
    )
    if right_hot:
        joined = joined.filter(f"coalesce({_MATCHED}, {_RIGHT_SALT} = 0)")
    return joined.selectExpr(*map(quote_name, output_cols))


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    on: Key,
    row_id: Key = ROW_POS,
    row_count: int | None = None,
) -> DataFrame:
    """Detect the hot keys of ``left`` and run ``lookup_join``. ``left`` should be cheap to read more than once."""
    return lookup_join(
        left, right, on, hot=find_hot_keys(left, on, row_count), row_id=row_id
    )


def join_copartitioned(
    left: DataFrame, right: DataFrame, distribution: Distribution
) -> DataFrame:
    """Left join on ``distribution.order_by``. ``left`` must come from ``repartition_by_slice`` with ``distribution``.

    Only ``right`` is shuffled. ``left`` keeps its partitioning across any number of these joins.
    """
    return left.join(
        repartition_by_slice(right, distribution),
        [SLICE_ID, *distribution.order_by],
        "left",
    )


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``lookup`` if its measured size is at most ``max_bytes``.

    For some sources Spark's size estimate is missing or far too high, so it would shuffle the large side
    on a low-cardinality key. Above the threshold, adaptive query execution splits such skewed keys.
    """
    size_bytes = lookup.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return broadcast(lookup) if size_bytes <= max_bytes else lookup


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: Key,
    how: str,
    extra_condition: Column | None = None,
) -> DataFrame:
    """Run a hash or sort-merge join in which null keys match each other. ``extra_condition`` must also hold, if given."""
    key_aliases = {name: f"_right_{name}" for name in get_key_columns(on)}
    condition = expr(
        " AND ".join(
            f"{quote_name(name)} <=> {quote_name(alias)}"
            for name, alias in key_aliases.items()
        )
    )
    joined = left.join(
        right.withColumnsRenamed(key_aliases),
        condition if extra_condition is None else condition & extra_condition,
        how,
    )
    return joined.drop(*key_aliases.values())


def _add_salt(
    df: DataFrame, key: Key, hot: HotKeys, row_id: Key, salt_col: str
) -> DataFrame:
    row_hash = f"xxhash64({quote_names(get_key_columns(row_id))})"
    return df.selectExpr(
        "*", f"coalesce(int(pmod({row_hash}, {hot.parts(key)})), 0) AS {salt_col}"
    )


def _replicate_for_salts(
    df: DataFrame, key: Key, hot: HotKeys, salt_col: str
) -> DataFrame:
    return df.selectExpr(
        "*", f"explode(sequence(0, {hot.parts(key)} - 1)) AS {salt_col}"
    )
