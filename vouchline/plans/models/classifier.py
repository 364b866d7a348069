"""Binary classifier for referrals: logistic regression on categorical features and target-encoded keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, expr, isnotnull, lit

from vouchline.operators.distribution import measure_distribution
from vouchline.operators.joins import lookup_join
from vouchline.session import run_concurrently
from vouchline.sources.tables import replace_table
from vouchline.workspace import materialize

LABEL_COLUMN = "label"

_NUM_FOLDS = 5
# Target encoding smoothing: at this many rows, a key's own rate and the global rate have equal weight.
_PRIOR_ROWS = 10
_NUM_HASH_FEATURES = 2**13
# Each optimizer iteration runs a Spark job, so scheduling overhead would dominate smaller tasks.
_MIN_EXAMPLES_PER_TASK = 100_000


@dataclass(frozen=True)
class FeatureSpec:
    """A model's input columns. ``row_id`` is a unique column used only to distribute rows across partitions."""

    row_id: str
    # String and boolean columns, treated as categorical features.
    traits: Sequence[str]
    # High-cardinality columns, such as ids, which are target-encoded from the training data.
    keys: Sequence[str]


@dataclass(frozen=True)
class OutcomeModel:
    features: FeatureSpec
    regression: LogisticRegressionModel
    track_records: Mapping[str, DataFrame]

    @classmethod
    def train(
        cls, train_df: DataFrame, features: FeatureSpec, folder: str
    ) -> "OutcomeModel":
        """Fit and save a model on ``train_df``, which must have a boolean ``LABEL_COLUMN`` and a ``referral_id``.

        Target encodings are computed out of fold, which excludes each row's own label and those of its
        duplicates. Otherwise target leakage would make the regression overfit to the encodings.
        """
        row_count, global_rate = train_df.selectExpr(
            "count(*)", f"(count_if({LABEL_COLUMN}) + 1) / (count(*) + 2)"
        ).first()
        with_folds = train_df.selectExpr(
            "*", f"int(pmod(xxhash64(referral_id), {_NUM_FOLDS})) AS fold"
        )
        write_tasks = (
            partial(
                replace_table,
                _compute_target_encoding(with_folds, key, global_rate),
                f"{folder}/track_records/{key}",
            )
            for key in features.keys
        )
        encodings = dict(
            zip(features.keys, run_concurrently(train_df.sparkSession, write_tasks))
        )
        _fit_logistic_regression(
            _build_feature_vectors(with_folds, features, encodings), row_count
        ).write().overwrite().save(f"{folder}/regression")
        # Reload the model: a freshly fitted one serializes its training summary and session into every scoring task.
        return cls(
            features, LogisticRegressionModel.load(f"{folder}/regression"), encodings
        )

    @classmethod
    def load(
        cls, spark: SparkSession, features: FeatureSpec, folder: str
    ) -> "OutcomeModel":
        encodings = {
            key: spark.read.parquet(f"{folder}/track_records/{key}")
            for key in features.keys
        }
        return cls(
            features, LogisticRegressionModel.load(f"{folder}/regression"), encodings
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with a ``score`` column holding the predicted probability of the positive class."""
        features_df = _build_feature_vectors(
            df.withColumn("fold", lit(_NUM_FOLDS)), self.features, self.track_records
        )
        positive_probability = vector_to_array(col("probability"))[1]
        return self.regression.transform(features_df).select(
            *df.columns, positive_probability.alias("score")
        )


def _fit_logistic_regression(
    features_df: DataFrame, row_count: int
) -> LogisticRegressionModel:
    # Add one all-zero row per class so the model is defined even for empty or single-class training data.
    zero_vector = array_to_vector(array_repeat(lit(0.0), _NUM_HASH_FEATURES))
    dummy_df = features_df.sparkSession.range(0, 2, 1, 1).select(
        zero_vector.alias("features"), expr(f"id = 1 AS {LABEL_COLUMN}")
    )
    train_df = (
        features_df.select(dummy_df.columns)
        .union(dummy_df)
        .withColumn(LABEL_COLUMN, col(LABEL_COLUMN).cast("double"))
    )
    # Regularization acts as a fixed prior on the weights, so its effect shrinks as the training set grows.
    estimator = LogisticRegression(
        regParam=10 / (row_count + 2), standardization=False, maxIter=25, tol=1e-3
    )
    return estimator.fit(
        materialize(train_df).coalesce(2 + row_count // _MIN_EXAMPLES_PER_TASK)
    )


def _compute_target_encoding(
    train_df: DataFrame, key: str, global_rate: float
) -> DataFrame:
    """Compute each key's smoothed lift over ``global_rate``: one out-of-fold entry per fold, then one for all rows."""
    fold_structs = ", ".join(f"""struct(
            sum(if(fold = {fold}, 0, int({LABEL_COLUMN}) - {global_rate}D)) / (count_if(fold <> {fold}) + {_PRIOR_ROWS}) AS lift,
            count_if(fold <> {fold}) AS rows)""" for fold in range(_NUM_FOLDS + 1))
    return (
        train_df.filter(isnotnull(key))
        .groupBy(key)
        .agg(expr(f"array({fold_structs}) AS records"))
    )


def _build_feature_vectors(
    df: DataFrame, features: FeatureSpec, encodings: Mapping[str, DataFrame]
) -> DataFrame:
    hot_keys = measure_distribution(df, features.keys).hot
    numeric_columns = []
    for key, encoding_df in encodings.items():
        lookup_df = encoding_df.withColumnRenamed("records", f"{key}_records")
        df = lookup_join(df, lookup_df, key, hot=hot_keys[key], row_id=features.row_id)
        count_expr = f"coalesce({key}_records[fold].rows, 0)"
        # Scale both to roughly the range of a one-hot feature so that one regularization strength suits all weights.
        encoded_features = {
            f"{key}_lift": expr(f"4 * coalesce({key}_records[fold].lift, 0)"),
            f"{key}_familiarity": expr(
                f"{count_expr} / ({count_expr} + {_PRIOR_ROWS})"
            ),
        }
        # Extract the features now so that the next join shuffles two numbers instead of the per-fold array.
        df = df.withColumns(encoded_features).drop(f"{key}_records")
        numeric_columns += encoded_features
    categorical_features = {
        f"{name}_category": expr(f"coalesce(string({name}), '')")
        for name in features.traits
    }
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES,
        inputCols=[*categorical_features, *numeric_columns],
        outputCol="features",
    )
    return hasher.transform(df.withColumns(categorical_features))


def area_under_roc(scored_df: DataFrame) -> float | None:
    """Return the ROC AUC over the labelled rows, or None unless both classes are present."""
    labelled_df = scored_df.filter(isnotnull(LABEL_COLUMN)).selectExpr(
        f"double({LABEL_COLUMN}) AS {LABEL_COLUMN}", "score"
    )
    if not labelled_df.selectExpr(f"min({LABEL_COLUMN}) < max({LABEL_COLUMN})").first()[
        0
    ]:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol=LABEL_COLUMN, numBins=0
    ).evaluate(labelled_df)
