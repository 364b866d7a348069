"""Sentence-level toxicity detection from document-level labels, using multiple-instance learning.

A logistic model scores each sentence from its words and their stems. A document is clean only if all its sentences
are, so its score is the noisy-OR ``1 - (1 - leak) * product(1 - sentence score)``. Fitting this to the document labels
concentrates the weight on a few features, so the sentence scores locate the toxic content.

A *plain* sentence contains none of the model's features. Its small baseline score accounts for toxicity the model does
not recognise. The total contribution of plain sentences is capped; otherwise any long document would score as toxic.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, length, lit, xxhash64

from vouchline.llm.documents import text_bytes, with_struct_fields
from vouchline.llm.execution import Store, interim_tables, map_slices, sliced_udf
from vouchline.llm.text_arrays import (
    GOLDEN_GAMMA,
    RollingHash,
    Texts,
    lengths_to_offsets,
    row_index_at,
    lengths_to_row_indices,
)
from vouchline.operators.frames import create_literal_df
from vouchline.sources.filesystem import literal_path

THRESHOLD = 0.7
# Limits on the training sample's document count and total size. They do not apply to scoring.
MAX_TRAINING_DOCUMENTS = 20_000
MAX_TRAINING_BYTES = 32 * 2**20
MAX_FEATURES = 2_000

STEM_BYTES = (4, 5, 6)
# G-test critical value: a candidate feature's association with toxic documents must be significant at p = 0.01.
_MIN_TEST_STATISTIC = 6.63
_STEPS, _STEP_SIZE, _PENALTY = 400, 0.3, 0.4
_LOWEST_LOGIT, _FIRST_LOGIT = -14.0, -8.0
# Priors: about 1 in 250 features is offensive, and this fraction of the documents containing such a feature are toxic.
_OFFENSIVE_LOGIT, _OFFENSIVE_PURITY = -5.5, 0.95
# Maximum number of plain sentences that count towards a document's score.
_PLAIN_CEILING = 200

_BYTE_VALUES = np.arange(256, dtype=np.uint8)
_IS_LETTER = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_IS_SENTENCE_END = np.isin(_BYTE_VALUES, list(b".!?"))
_SCORE_SCHEMA = "struct<score double, toxic_sentences array<struct<start long, end long, score double>>>"
_MODEL_SCHEMA = "features array<long>, weights array<double>, bias double, leak double"


@dataclass(frozen=True)
class ToxicityModel:
    """Word and stem hashes, their weights, and the logits of a plain sentence (``bias``) and an empty text (``leak``)."""

    features: tuple[int, ...] = ()
    weights: tuple[float, ...] = ()
    bias: float = _LOWEST_LOGIT
    leak: float = _LOWEST_LOGIT

    @cached_property
    def index(self) -> pd.Index:
        return pd.Index(self.features, dtype=np.int64)

    def save(self, spark: SparkSession, path: str) -> None:
        fields = {name: getattr(self, name) for name in self.__dataclass_fields__}
        create_literal_df(spark, [fields], _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        row = spark.read.parquet(literal_path(path)).first()
        return cls(tuple(row.features), tuple(row.weights), row.bias, row.leak)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, ``toxic``) on a hash-based sample of whole texts within both limits.

    Labels with a null id or value are ignored. Identical texts are deduplicated and treated as toxic if their labels
    conflict. Texts larger than half of ``max_bytes`` are excluded. With no toxic examples, the model flags nothing.
    """
    with interim_tables(docs.sparkSession) as materialize:
        sample, n_toxic, n_clean = _sample_training_data(
            docs, labels, max_documents, max_bytes, materialize
        )
        if not n_toxic:
            return ToxicityModel()
        features = _select_toxic_features(sample, n_toxic, n_clean)
        schema = "rank long, toxic boolean, sentences long, hit_sentences array<int>, hit_features array<int>"
        bags = map_slices(
            sample,
            "bytes",
            partial(_build_feature_bags, ToxicityModel(features)),
            schema,
        ).toArrow()
    return _fit_noisy_or(features, bags.sort_by("rank"))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Add a document ``score`` from 0 to 1, and ``toxic_sentences`` as UTF-8 byte ranges with per-sentence scores.

    ``sentence_threshold`` is inclusive. Null and empty texts get the model's minimum score. Scores depend only on the
    text, so duplicate rows score the same. Null ids and other columns pass through.
    """
    score_udf = sliced_udf(
        docs.sparkSession,
        partial(_score_batch, model, sentence_threshold),
        _SCORE_SCHEMA,
    )
    return with_struct_fields(docs, score_udf(text_bytes()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    score_udf = sliced_udf(
        docs.sparkSession, partial(_score_batch, model, threshold), _SCORE_SCHEMA
    )
    return docs.where(score_udf(text_bytes())["score"] < threshold)


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_bytes: int,
    materialize: Store,
) -> tuple[DataFrame, int, int]:
    """Return the training sample (``rank``, ``toxic``, ``bytes``) and its toxic and clean document counts."""
    sampled_labels_df = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    texts_df = docs.select(
        "doc_id", xxhash64(text_bytes()).alias("rank"), text_bytes().alias("bytes")
    )
    labelled_df = materialize(
        texts_df.where(length("bytes") <= max_bytes // 2)
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("rank", "bytes")
        .agg(F.max("toxic").alias("toxic"))
    )
    sizes = (
        labelled_df.select("rank", "toxic", length("bytes").alias("size"))
        .orderBy("rank")
        .limit(max_documents)
    )
    sizes = sizes.collect()
    sizes = sizes[
        : np.searchsorted(
            np.cumsum([row.size for row in sizes]), max_bytes, side="right"
        )
    ]
    n_toxic = sum(row.toxic for row in sizes)
    return (
        labelled_df.where(col("rank") <= sizes[-1].rank if sizes else lit(False)),
        n_toxic,
        len(sizes) - n_toxic,
    )


def _select_toxic_features(
    sample: DataFrame, n_toxic: int, n_clean: int
) -> tuple[int, ...]:
    """Select the features most overrepresented in toxic documents, ranked by G-test statistic."""

    def entropy_sql(a: str, b: str) -> str:
        return " ".join(
            f"{sign} ({n}) * ln(greatest({n}, 1))"
            for sign, n in (("+", f"{a} + {b}"), ("-", a), ("-", b))
        )

    conditional_entropy = f"{entropy_sql('in_toxic', 'in_clean')} {entropy_sql(f'{n_toxic} - in_toxic', f'{n_clean} - in_clean')}"
    ranked_df = (
        map_slices(
            sample,
            "bytes",
            _count_document_frequencies,
            "feature long, in_toxic long, in_clean long",
        )
        .groupBy("feature")
        .agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
        .where(f"in_toxic * {n_clean} > in_clean * {n_toxic}")
        .withColumn(
            "evidence",
            expr(
                f"2 * ({entropy_sql(str(n_toxic), str(n_clean))} - ({conditional_entropy}))"
            ),
        )
        .where(col("evidence") >= _MIN_TEST_STATISTIC)
        .orderBy(desc("evidence"), "feature")
    )
    return tuple(row.feature for row in ranked_df.limit(MAX_FEATURES).collect())


@dataclass(frozen=True)
class _Sentences:
    """Sentence spans and hashed features for a batch of texts.

    ``counts`` is the number of sentences per text, and ``holders`` is the sentence index of each hash in ``features``.
    """

    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "_Sentences":
        texts = Texts.of(column)
        word_starts, word_ends = texts.runs(_IS_LETTER[texts.data])
        is_boundary = texts.data == ord("\n")
        is_boundary[1:] |= _IS_SENTENCE_END[texts.data[:-1]] & ~texts.in_words()[1:]
        sentence_starts, sentence_ends = texts.runs(~is_boundary)
        word_to_sentence = lengths_to_row_indices(
            np.diff(
                np.searchsorted(word_starts, sentence_starts), append=len(word_starts)
            )
        )

        hasher = RollingHash(_fold_case(texts.data))
        features = [hasher.of(word_starts, word_ends) + GOLDEN_GAMMA]
        sentence_indices = [word_to_sentence]
        for stem_length in STEM_BYTES:
            word_indices = np.flatnonzero(word_ends - word_starts >= stem_length)
            features.append(
                hasher.of(
                    word_starts[word_indices], word_starts[word_indices] + stem_length
                )
            )
            sentence_indices.append(word_to_sentence[word_indices])
        counts = np.diff(np.searchsorted(sentence_starts, texts.offsets))
        text_starts = np.repeat(texts.offsets[:-1], counts)
        features = np.concatenate(features).view(np.int64)
        sentence_indices = np.concatenate(sentence_indices)
        return cls(
            counts,
            sentence_starts - text_starts,
            sentence_ends - text_starts,
            features,
            sentence_indices,
        )

    def hits(self, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (sentence index, feature index) pairs for the features in ``model``."""
        feature_indices = model.index.get_indexer(self.features)
        in_model = feature_indices >= 0
        return np.divmod(
            np.unique(self.holders[in_model] << 32 | feature_indices[in_model]), 1 << 32
        )


def _fold_case(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII and Latin-1 letters in UTF-8 bytes, preserving byte offsets."""
    is_upper = data - np.uint8(ord("A")) < 26
    is_upper[1:] |= (data[:-1] == 0xC3) & (data[1:] - np.uint8(0x80) < 0x1F)
    return data | is_upper.view(np.uint8) << 5


def _count_document_frequencies(sample: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sentences = _Sentences.of(sample["bytes"])
    codes, features = pd.factorize(sentences.features)
    doc_indices, codes = np.divmod(
        pd.unique(
            lengths_to_row_indices(sentences.counts)[sentences.holders] << 32 | codes
        ),
        1 << 32,
    )
    is_toxic = sample["toxic"].to_numpy(zero_copy_only=False)[doc_indices]
    in_toxic, in_clean = (
        np.bincount(codes[mask], minlength=len(features))
        for mask in (is_toxic, ~is_toxic)
    )
    yield pa.record_batch(
        {"feature": features, "in_toxic": in_toxic, "in_clean": in_clean}
    )


def _build_feature_bags(
    model: ToxicityModel, sample: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    sentences = _Sentences.of(sample["bytes"])
    sentence_indices, feature_indices = sentences.hits(model)
    doc_offsets = lengths_to_offsets(sentences.counts)
    to_list_array = partial(
        pa.ListArray.from_arrays,
        np.searchsorted(sentence_indices, doc_offsets).astype(np.int32),
    )
    yield pa.record_batch(
        {
            "rank": sample["rank"],
            "toxic": sample["toxic"],
            "sentences": sentences.counts,
            "hit_sentences": to_list_array(
                (
                    sentence_indices
                    - doc_offsets[row_index_at(doc_offsets, sentence_indices)]
                ).astype(np.int32)
            ),
            "hit_features": to_list_array(feature_indices.astype(np.int32)),
        }
    )


def _fit_noisy_or(features: tuple[int, ...], bags: pa.Table) -> ToxicityModel:
    """Maximise the noisy-OR likelihood twice with non-negative weights, and keep each feature's higher weight.

    The *sparse* fit uses a log penalty that keeps most weights at 0, which favours stems shared by many insults.
    However, one toxic feature is enough to explain a document's label, so this fit drops insults that only co-occur
    with others. The *broad* fit retains them by scaling each feature's penalty by its probability of being benign.
    """
    is_toxic = bags["toxic"].to_numpy()
    sentence_counts = bags["sentences"].to_numpy()
    doc_indices = lengths_to_row_indices(
        pc.list_value_length(bags["hit_features"]).to_numpy()
    )
    sentence_indices, feature_indices = (
        pc.list_flatten(bags[name]).to_numpy()
        for name in ("hit_sentences", "hit_features")
    )
    sentence_keys, hit_to_sentence = np.unique(
        doc_indices << 32 | sentence_indices, return_inverse=True
    )
    sentence_to_doc = sentence_keys >> 32
    plain_counts = np.minimum(
        sentence_counts - np.bincount(sentence_to_doc, minlength=len(is_toxic)),
        _PLAIN_CEILING,
    )

    def compute_gradient(penalty: np.ndarray | float, params: np.ndarray) -> np.ndarray:
        weights, (bias, leak) = params[:-2], params[-2:]
        logits = bias + np.bincount(
            hit_to_sentence, weights[feature_indices], len(sentence_keys)
        )
        hazards = (
            np.bincount(sentence_to_doc, _softplus(logits), len(is_toxic))
            + plain_counts * _softplus(bias)
            + _softplus(leak)
        )
        hazard_grad = np.where(is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0)
        logit_grad = hazard_grad[sentence_to_doc] * _sigmoid(logits)
        return np.append(
            np.bincount(feature_indices, logit_grad[hit_to_sentence], len(features))
            + penalty / (1 + weights),
            [
                logit_grad.sum() + hazard_grad @ plain_counts * _sigmoid(bias),
                hazard_grad.sum() * _sigmoid(leak),
            ],
        )

    # The parameter vector is [*weights, bias, leak]. Features more specific to toxic documents start with higher weights.
    precision = np.bincount(feature_indices, is_toxic[doc_indices], len(features)) / (
        np.bincount(feature_indices, minlength=len(features)) + 4
    )
    initial_params = np.append(
        -_FIRST_LOGIT / 2 * precision**2, [_FIRST_LOGIT, _FIRST_LOGIT / 2]
    )
    lower_bounds = np.append(np.zeros(len(features)), [_LOWEST_LOGIT] * 2)
    benign_probs = _estimate_benign_probabilities(
        is_toxic, sentence_counts, doc_indices, feature_indices, len(features)
    )
    sparse_fit, broad_fit = (
        _minimize_with_adam(
            partial(compute_gradient, penalty), initial_params, lower_bounds
        )
        for penalty in (_PENALTY, _PENALTY * benign_probs)
    )

    # Rescale the sparse weights to the broad fit's bias so they still flag the same sentences.
    weights = np.maximum(
        broad_fit[:-2], sparse_fit[:-2] * broad_fit[-2] / min(sparse_fit[-2], -1.0)
    )
    nonzero_indices = np.flatnonzero(weights)
    return ToxicityModel(
        tuple(features[i] for i in nonzero_indices),
        tuple(weights[nonzero_indices].tolist()),
        *broad_fit[-2:].tolist(),
    )


def _minimize_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    params: np.ndarray,
    lower_bounds: np.ndarray,
) -> np.ndarray:
    """Run Adam with linear learning rate decay, clipping the parameters to ``lower_bounds`` after each step."""
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        grad = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params = np.maximum(
            params - _STEP_SIZE * (1 - step / _STEPS) * update, lower_bounds
        )
    return params


def _estimate_benign_probabilities(
    is_toxic: np.ndarray,
    sentence_counts: np.ndarray,
    doc_indices: np.ndarray,
    feature_indices: np.ndarray,
    n_features: int,
) -> np.ndarray:
    """Estimate the probability that each feature is benign, assuming benign ones occur in proportion to text length."""
    doc_indices, feature_indices = np.divmod(
        np.unique(doc_indices << 32 | feature_indices), 1 << 32
    )
    toxic_fraction = (sentence_counts[is_toxic].sum() + 1) / (sentence_counts.sum() + 2)
    likelihood_ratios = np.where(
        is_toxic,
        _OFFENSIVE_PURITY / toxic_fraction,
        (1 - _OFFENSIVE_PURITY) / (1 - toxic_fraction),
    )
    return _sigmoid(
        -_OFFENSIVE_LOGIT
        - np.bincount(
            feature_indices, np.log(likelihood_ratios)[doc_indices], n_features
        )
    )


def _softplus(logits: np.ndarray) -> np.ndarray:
    """Return ``-log(1 - sigmoid(logits))``, which turns a noisy-OR into a sum."""
    return np.logaddexp(0, logits)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return -np.expm1(-_softplus(logits))


def _score_batch(
    model: ToxicityModel, sentence_threshold: float, column: pa.Array
) -> pa.Array:
    sentences = _Sentences.of(column)
    sentence_indices, feature_indices = sentences.hits(model)
    logits = model.bias + np.bincount(
        sentence_indices,
        np.array(model.weights)[feature_indices],
        len(sentences.starts),
    )
    hit_sentences = np.unique(sentence_indices)
    doc_indices = lengths_to_row_indices(sentences.counts)[hit_sentences]
    plain_counts = np.minimum(
        sentences.counts - np.bincount(doc_indices, minlength=len(column)),
        _PLAIN_CEILING,
    )
    baseline_hazards = plain_counts * _softplus(model.bias) + _softplus(model.leak)
    hazards = (
        np.bincount(doc_indices, _softplus(logits[hit_sentences]), len(column))
        + baseline_hazards
    )

    sentence_scores = _sigmoid(logits)
    toxic_indices = np.flatnonzero(sentence_scores >= sentence_threshold)
    field_arrays = [
        values[toxic_indices]
        for values in (sentences.starts, sentences.ends, sentence_scores)
    ]
    toxic_sentences = pa.ListArray.from_arrays(
        np.searchsorted(toxic_indices, lengths_to_offsets(sentences.counts)).astype(
            np.int32
        ),
        pa.StructArray.from_arrays(field_arrays, ["start", "end", "score"]),
    )
    return pa.StructArray.from_arrays(
        [-np.expm1(-hazards), toxic_sentences], ["score", "toxic_sentences"]
    )
