"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr

from vouchline.sources.filesystem import resolve

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Directories created by ``materialize_and_count`` in this process, keyed by the DataFrame it returned.
_owned_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="vouchline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/vouchline/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint, for plans that read it several times."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and return it with its row count, computed in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(df.observe(observation, expr("count(*) AS rows")))
    return checkpointed_df, observation.get["rows"]


def materialize_and_count(
    df: DataFrame, counting: str = "true", *extra_conditions: str
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Write ``df`` to Parquet and return it with one row count per SQL predicate in ``counting`` and ``extra_conditions``.

    This is slower to write than a checkpoint but faster to read, and gives Spark accurate size statistics. Iterative
    jobs need those: a checkpoint inherits the size estimate of its plan, which repeated self-joins inflate without bound.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "interim")
    observation = Observation()
    count_exprs = {
        f"rows_{index}": count_if(expr(condition))
        for index, condition in enumerate((counting, *extra_conditions))
    }
    df.observe(
        observation,
        *(count_expr.alias(name) for name, count_expr in count_exprs.items()),
    ).write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _owned_folders[materialized_df] = path
    return materialized_df, *(observation.get[name] for name in count_exprs)


def rematerialize_and_count(
    previous_df: DataFrame, df: DataFrame, *counting: str
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Run ``materialize_and_count`` for the next iteration, then delete any files it wrote for ``previous_df``."""
    result = materialize_and_count(df, *counting)
    if previous_dir := _owned_folders.pop(previous_df, None):
        filesystem, path = resolve(df.sparkSession, previous_dir)
        filesystem.delete(path, True)
    return result
