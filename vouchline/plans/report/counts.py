"""Run metrics for the validation job: loaded, deduplicated and joined row counts, and verdict totals."""

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from vouchline.operators.frames import add_codegen_barrier, union_all
from vouchline.plans.report.validation import VERDICT_COLUMN, verdicts
from vouchline.schema import LEADS, REFERRALS, REWARD_LOGS, USERS
from vouchline.sources.exports import Exports, Source

_HISTORY_KEYS = {USERS: "user_id", LEADS: "lead_id", REWARD_LOGS: "user_referral_id"}
_STAGES = ("loaded", "current", "joined", "verdict")


def count_by_validity(validated_df: DataFrame) -> DataFrame:
    """Return a single row with the valid, invalid and total row counts."""
    return validated_df.selectExpr(
        f"count_if({VERDICT_COLUMN}) AS valid_count",
        f"count_if(NOT {VERDICT_COLUMN}) AS invalid_count",
        "count(*) AS total",
    )


def stage_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows at each stage of the validation job, without writing the report.

    ``extra_rows`` is positive when a duplicate status, reward or payment key causes join fan-out.
    """
    exports = Exports(spark, source)

    def count_rows(df: DataFrame, stage: str, subject: str, sign: int = 1) -> DataFrame:
        return df.selectExpr(
            f"'{stage}' AS stage",
            f"'{subject}' AS subject",
            f"{sign} * count(*) AS rows",
        )

    loaded_counts = [
        count_rows(table, "loaded", name) for name, table in exports.tables.items()
    ]
    current_counts = [
        count_rows(exports.text(name, key).select(key).distinct(), "current", name)
        for name, key in _HISTORY_KEYS.items()
    ]
    joined_counts = count_by_validity(verdicts(spark, exports.tables)).selectExpr(
        """stack(4, 'joined', 'rows', total, 'joined', 'extra_rows', total,
            'verdict', 'valid', valid_count, 'verdict', 'invalid', invalid_count) AS (stage, subject, rows)"""
    )
    negated_referral_count = count_rows(
        exports.tables[REFERRALS], "joined", "extra_rows", sign=-1
    )
    all_counts = union_all(
        [*loaded_counts, *current_counts, joined_counts, negated_referral_count]
    )
    return all_counts.groupBy("stage", "subject").agg(expr("sum(rows) AS row_count"))


class RunLog:
    """Context manager that collects row counts during a write, avoiding a second scan of the inputs.

    A stage that Spark retries after losing an executor may be counted twice. The verdict totals are
    observed at the write itself and are always exact, as is ``stage_row_counts``.
    """

    def __init__(self) -> None:
        self._watched: list[tuple[str, DataFrame, list[str], Observation]] = []
        self._held: list[DataFrame] = []
        self._counted: dict[tuple[str, str], int] = {}

    def __enter__(self) -> "RunLog":
        return self

    def __exit__(self, *exc_info: object) -> None:
        for df in self._held:
            df.unpersist()

    def watch(self, stage: str, subject: str, df: DataFrame) -> DataFrame:
        # Joined rows are always fully consumed, and row numbering depends on their existing partitioning.
        if stage == "joined":
            return self._observe(stage, df, [f"count(*) AS {subject}"])
        # Without a barrier, a sort-merge join stops reading after its last match and the observation undercounts.
        if stage != "current":
            return add_codegen_barrier(
                self._observe(stage, df, [f"count(*) AS {subject}"])
            )
        # A deduplicated history is already partitioned by its join key. Caching preserves that; a barrier would not.
        self._held.append(df.persist(StorageLevel.DISK_ONLY))
        self._counted[stage, subject] = df.count()
        return df

    def watch_verdicts(self, df: DataFrame) -> DataFrame:
        metric_exprs = [
            f"count_if({VERDICT_COLUMN}) AS valid",
            f"count_if(NOT {VERDICT_COLUMN}) AS invalid",
        ]
        return self._observe("verdict", df, metric_exprs)

    def counts(self) -> dict[tuple[str, str], int]:
        """Return row counts by stage and subject. Call this after the write."""
        counts = dict(self._counted)
        for stage, df, metric_exprs, observation in self._watched:
            try:
                metrics = observation.get
            except Py4JJavaError:
                # Spark optimized away a join with an empty table, and this observation along with it.
                metrics = df.selectExpr(*metric_exprs).first().asDict()
            counts |= {(stage, subject): count for subject, count in metrics.items()}
        counts["joined", "extra_rows"] = (
            counts["joined", "rows"] - counts["loaded", REFERRALS]
        )
        return dict(
            sorted(counts.items(), key=lambda entry: _STAGES.index(entry[0][0]))
        )

    def _observe(self, stage: str, df: DataFrame, metric_exprs: list[str]) -> DataFrame:
        observation = Observation()
        self._watched.append((stage, df, metric_exprs, observation))
        return df.observe(observation, *map(expr, metric_exprs))
