"""Toxicity scoring and offending-sentence detection using multiple-instance learning.

A document is a bag of sentences and is toxic if any of them is. Each sentence gets a logistic
score from its words and their stems, and a noisy-or combines them:
``1 - score = (1 - leak) * product(1 - sentence score)``. Labels are document-level; fitting that
product to them attributes toxicity to the sentences that occur only in toxic documents.

Computations use hazards, ``-log(1 - score)``, which turn the product into a sum.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellpulse.llm.arrays import (
    HashSet,
    is_run_start,
    build_list_array,
    lengths_to_segment_ids,
    find_runs,
)
from wellpulse.llm.frames import materialise, select_texts
from wellpulse.llm.parcels import rebatch_tables
from wellpulse.llm.tokens import ALPHANUMERIC, Bytes, Words, split_batches, text_slices

TOXIC_FROM = 0.5
SENTENCE_ENDS = b".!?\n"
STEM_BYTES = (4, 5, 6, 7)
# Bits reserved alongside a feature hash for the row index within a slice.
ROW_BITS = 20
# Critical values of the log-likelihood ratio at p = 1e-4 and p = 1e-5. Term frequencies ("uses")
# are bursty, so they get the stricter threshold.
MIN_PRESENCE_EVIDENCE = 15.14
MIN_USE_EVIDENCE = 19.51
# Term frequencies are quantised to multiples of this unit so that sums are exact in any order.
USE_UNIT = 2**-6
# With many labels, even common words with a slight toxic skew are significant, so also check lift.
MIN_LIFT = 2
COUNTS = ("toxic", "clean", "toxic_uses", "clean_uses")
# In a toxic document, flag sentences with at least this fraction of the highest sentence hazard.
OFFENDING_SHARE = 0.1
L1_PENALTY, LEARNING_RATE, STEPS = 1.0, 0.15, 300
# Hazard scale factors to try after training, in descending order from 1.
SCALES = 0.95 ** np.arange(30)
# Train on the driver up to this many feature occurrences. Above it, Spark computes the same sums.
MAX_LOCAL_SIGHTINGS = 4_000_000
BAGS = "text_hash long, toxic boolean, sentences array<int>, features array<int>"
VERDICT = """struct<score: double,
    offending: array<struct<start: int, end: int, score: double, text: string>>>"""


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-or model over word and stem features. Sentences with no known feature score zero."""

    features: HashSet
    weights: np.ndarray
    bias: float
    leak: float
    scale: float

    def verdict(self, text: Column | str = "text") -> Column:
        """Return a struct of the document's ``score`` and, if toxic, its ``offending`` sentences.

        Sentence spans are UTF-8 byte offsets. Null and empty texts get the minimum score.
        """

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._judge(texts[rows]) for rows in text_slices(texts)]
            )

        return F.arrow_udf(score_texts, VERDICT)(text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table."""
        row = vars(self) | {"features": self.features.hashes.view(np.int64)}
        table = pa.table({name: [value] for name, value in row.items()})
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        row = spark.read.parquet(path).first()
        features = HashSet(np.array(row.features, np.int64).view(np.uint64))
        return cls(features, np.array(row.weights), row.bias, row.leak, row.scale)

    def _judge(self, texts: pa.Array) -> pa.Array:
        raw = Bytes.of(texts)
        words = Words.of(texts, ALPHANUMERIC)
        bounds = _sentence_bounds(raw, words)
        sentence_ids, feature_ids = _find_feature_occurrences(
            words, bounds, self.features
        )
        sentence_ids, inverse_indices = np.unique(sentence_ids, return_inverse=True)
        logits = self.bias + np.bincount(
            inverse_indices, self.weights[feature_ids], len(sentence_ids)
        )
        hazards = self.scale * np.logaddexp(0, logits)
        rows = words.text_of(bounds[sentence_ids])
        scores = _hazard_to_probability(
            self.leak + np.bincount(rows, hazards, len(texts))
        )

        max_hazards = np.zeros(len(texts))
        np.maximum.at(max_hazards, rows, hazards)
        flagged = (hazards >= OFFENDING_SHARE * max_hazards[rows]) | (
            _hazard_to_probability(hazards) >= TOXIC_FROM
        )
        flagged &= scores[rows] >= TOXIC_FROM
        rows = rows[flagged]
        start_words = bounds[sentence_ids[flagged]]
        end_words = bounds[sentence_ids[flagged] + 1]
        starts = words.origins[start_words] - rows
        ends = (
            words.origins[end_words - 1]
            - rows
            + words.bounds[end_words]
            - words.bounds[end_words - 1]
            - 1
        )
        offending = {
            "start": (starts - raw.offsets[rows]).astype(np.int32),
            "end": (ends - raw.offsets[rows]).astype(np.int32),
            "score": _hazard_to_probability(hazards[flagged]),
            "text": raw.cut(starts, ends).view(pa.string()),
        }
        offending = build_list_array(
            rows, pa.record_batch(offending).to_struct_array(), len(texts)
        )
        return pa.record_batch(
            {"score": scores, "offending": offending}
        ).to_struct_array()


def train_toxicity(
    documents: DataFrame, labels: DataFrame, max_documents: int = 200_000
) -> ToxicityModel:
    """Train a model on the full text of the documents that have a ``toxic`` value in ``labels``.

    At most ``max_documents`` labels are sampled by hash, and identical texts are deduplicated.
    Spark counts all their words and stems and selects every feature significantly associated with
    toxic documents. Training uses every occurrence of the selected features.

    Null labels and ids are ignored, and conflicting labels resolve to toxic. With no toxic
    examples, every text scores low. Features come only from the text column.
    """
    sampled_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
        .toArrow()
    )
    sampled_labels = documents.sparkSession.createDataFrame(
        sampled_labels, "doc_id long, toxic boolean"
    )
    labelled = select_texts(documents).join(F.broadcast(sampled_labels), "doc_id")
    examples = materialise(labelled.groupBy("text").agg(F.max("toxic").alias("toxic")))
    features = _select_toxic_features(examples)

    def build_feature_bags(batches):
        for batch in split_batches(batches):
            words = Words.of(batch["text"], ALPHANUMERIC)
            bounds = _sentence_bounds(Bytes.of(batch["text"]), words)
            sentence_ids, feature_ids = _find_feature_occurrences(
                words, bounds, features
            )
            rows = words.text_of(bounds[sentence_ids])
            sentence_starts = bounds[sentence_ids] - words.offsets[rows]
            list_arrays = [
                build_list_array(rows, v.astype(np.int32), len(batch))
                for v in (sentence_starts, feature_ids)
            ]
            column_names = ["text_hash", "toxic", "sentences", "features"]
            yield pa.record_batch(
                [batch["text_hash"], batch["toxic"], *list_arrays], column_names
            )

    bags = examples.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        build_feature_bags, BAGS
    )
    return _fit(materialise(bags), features)


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows whose text the model classifies as toxic, preserving all columns."""
    return documents.filter(
        model.verdict(F.col("text").cast("string")).score < TOXIC_FROM
    )


def _hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazards)


def _sentence_bounds(raw: Bytes, words: Words) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the end of the last sentence."""
    terminator_offsets = np.flatnonzero(
        np.logical_or.reduce([raw.data == byte for byte in SENTENCE_ENDS])
    )
    is_boundary = np.zeros(len(words.origins) + 1, bool)
    is_boundary[
        np.searchsorted(
            words.origins, terminator_offsets + raw.text_of(terminator_offsets)
        )
    ] = True
    is_boundary[words.offsets] = True
    return np.flatnonzero(is_boundary)


def _extract_features(words: Words) -> Iterator[np.ndarray]:
    """Yield per-word feature hashes: one array for whole words, then one per stem length."""
    for feature_type, stem_bytes in enumerate((None, *STEM_BYTES)):
        yield (words.codes(stem_bytes) >> ROW_BITS) ^ feature_type


def _find_feature_occurrences(
    words: Words, bounds: np.ndarray, vocabulary: HashSet
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence index and feature index of each vocabulary match, in text order."""
    positions, feature_ids = np.concatenate(
        [vocabulary.find(hashes) for hashes in _extract_features(words)], axis=1
    )
    order = np.argsort(positions, kind="stable")
    return np.searchsorted(bounds, positions[order], "right") - 1, feature_ids[order]


def _count_features(batch: pa.RecordBatch) -> pa.Table:
    """Compute ``COUNTS`` per feature. Uses sum the per-document term frequency, ``1 + ln(n)``."""
    words = Words.of(batch["text"], ALPHANUMERIC)
    rows = lengths_to_segment_ids(words.counts).view(np.uint64)
    packed_keys = np.sort(
        np.concatenate(
            [hashes << ROW_BITS | rows for hashes in _extract_features(words)]
        )
    )
    run_starts, occurrences = find_runs(packed_keys)
    features, rows = packed_keys[run_starts] >> ROW_BITS, packed_keys[run_starts] & (
        2**ROW_BITS - 1
    )
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
    term_freqs = np.rint((1 + np.log(occurrences)) / USE_UNIT).astype(np.int64)
    feature_starts, _ = find_runs(features)
    columns = is_toxic, ~is_toxic, term_freqs * is_toxic, term_freqs * ~is_toxic
    sums = (
        np.add.reduceat(column, feature_starts, dtype=np.int64) for column in columns
    )
    return pa.table(
        [features[feature_starts].view(np.int64), *sums], ["feature", *COUNTS]
    )


def _aggregate_feature_counts(examples: DataFrame) -> DataFrame:
    """Sum ``COUNTS`` for features in multiple toxic documents; a null feature holds grand totals."""

    def count_partition(batches):
        for table in rebatch_tables(map(_count_features, split_batches(batches))):
            totals = table.group_by("feature", use_threads=False).aggregate(
                [(name, "sum") for name in COUNTS]
            )
            yield from totals.rename_columns(["feature", *COUNTS]).to_batches()

    return (
        examples.mapInArrow(
            count_partition, ", ".join(f"{name} long" for name in ("feature", *COUNTS))
        )
        .rollup("feature")
        .agg(*(F.sum(name).alias(name) for name in COUNTS))
        .filter("feature IS NULL OR toxic > 1")
    )


def _log_likelihood_ratio(toxic: Column, clean: Column, toxic_rate: float) -> Column:
    """Compute the G-test statistic of the observed counts against the expected ``toxic_rate``."""
    cells = ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    terms = (
        2 * n * F.log(F.try_divide(n, (toxic + clean) * rate)) for n, rate in cells
    )
    return sum(F.coalesce(term, F.lit(0.0)) for term in terms)


def _exceeds_min_lift(toxic: Column, clean: Column, toxic_rate: float) -> Column:
    return toxic * (1 - toxic_rate) > MIN_LIFT * clean * toxic_rate


def _select_toxic_features(examples: DataFrame) -> HashSet:
    """Select all features significantly associated with toxicity, using two likelihood ratio tests.

    One tests document frequency. The other tests term frequency, which detects insults in
    languages with few examples, since toxic documents tend to repeat them.
    """
    counts = materialise(_aggregate_feature_counts(examples))
    n_toxic, n_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    toxic_rate = n_toxic / max(n_toxic + n_clean, 1)
    toxic = F.col("toxic")
    clean = F.col("clean")
    absence_llr = _log_likelihood_ratio(n_toxic - toxic, n_clean - clean, toxic_rate)
    doc_freq_score = (
        _log_likelihood_ratio(toxic, clean, toxic_rate) + absence_llr
    ) / MIN_PRESENCE_EVIDENCE

    totals = counts.filter("feature IS NULL").first()
    toxic_term_rate = (
        totals.toxic_uses / (totals.toxic_uses + totals.clean_uses) if totals else 0.0
    )
    term_freqs = F.col("toxic_uses") * USE_UNIT, F.col("clean_uses") * USE_UNIT
    score = F.greatest(
        doc_freq_score,
        _log_likelihood_ratio(*term_freqs, toxic_term_rate) / MIN_USE_EVIDENCE,
    )
    selected = (
        counts.filter("feature IS NOT NULL")
        .filter(
            _exceeds_min_lift(toxic, clean, toxic_rate)
            & _exceeds_min_lift(*term_freqs, toxic_term_rate)
        )
        .filter(score >= 1)
        .select("feature")
        .toArrow()
    )
    return HashSet(selected["feature"].to_numpy().view(np.uint64))


class _FeatureBags:
    """Feature occurrences for a batch of examples. Gradients and errors sum across batches.

    ``params`` holds the model weights, followed by the bias and the logarithm of the leak.
    """

    def __init__(self, bags: pa.Table):
        self.toxic = bags["toxic"].to_numpy()
        sentence_starts, feature_ids = (
            bags[name].combine_chunks() for name in ("sentences", "features")
        )
        bag_ids = sentence_starts.value_parent_indices().to_numpy()
        is_new_sentence = is_run_start(bag_ids, sentence_starts.flatten().to_numpy())
        self.seen = feature_ids.flatten().to_numpy().astype(np.intp)
        self.sentence_of = np.cumsum(is_new_sentence) - 1
        self.bag_of = bag_ids[is_new_sentence]

    def gradient(self, params: np.ndarray) -> np.ndarray:
        """Compute the gradient of the negative log-likelihood with respect to ``params``."""
        hazards, bag_hazards = self._forward(params)
        bag_grad = 1 - self.toxic / _hazard_to_probability(bag_hazards)
        logit_grad = bag_grad[self.bag_of] * _hazard_to_probability(hazards)
        weight_grad = np.bincount(
            self.seen, logit_grad[self.sentence_of], len(params) - 2
        )
        return np.concatenate(
            [weight_grad, [logit_grad.sum(), np.exp(params[-1]) * bag_grad.sum()]]
        )

    def errors(self, params: np.ndarray) -> np.ndarray:
        """Count the misclassified examples for each factor in ``SCALES``."""
        _, bag_hazards = self._forward(params)
        predictions = (
            _hazard_to_probability(scale * bag_hazards) >= TOXIC_FROM
            for scale in SCALES
        )
        return np.array(
            [np.sum(predicted != self.toxic) for predicted in predictions], float
        )

    def _forward(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        logits = params[-2] + np.bincount(
            self.sentence_of, params[self.seen], len(self.bag_of)
        )
        hazards = np.logaddexp(0, logits)
        return hazards, np.bincount(self.bag_of, hazards, len(self.toxic)) + np.exp(
            params[-1]
        )


def _make_bag_aggregator(
    bags: DataFrame,
) -> Callable[[Callable, np.ndarray], np.ndarray]:
    """Return a function that sums a ``_FeatureBags`` metric, on the driver if the input is small."""
    if (bags.agg(F.sum(F.size("features"))).first()[0] or 0) <= MAX_LOCAL_SIGHTINGS:
        local_bags = _FeatureBags(bags.toArrow().sort_by("text_hash"))
        return lambda metric_fn, params: metric_fn(local_bags, params)
    coalesced = bags.coalesce(bags.sparkSession.sparkContext.defaultParallelism)

    def aggregate(metric_fn: Callable, params: np.ndarray) -> np.ndarray:
        def sum_partition(batches):
            sums = sum(
                metric_fn(_FeatureBags(table), params)
                for table in rebatch_tables(map(pa.table, batches))
            )
            if np.ndim(sums):
                yield pa.record_batch({"sums": [sums]})

        return sum(
            coalesced.mapInArrow(sum_partition, "sums array<double>")
            .toArrow()["sums"]
            .to_numpy()
        )

    return aggregate


def _fit(bags: DataFrame, features: HashSet) -> ToxicityModel:
    """Maximise the noisy-or likelihood with Adam, keeping weights sparse and non-negative."""
    aggregate = _make_bag_aggregator(bags)
    params = np.concatenate([np.zeros(len(features)), [-4.0, -4.0]])
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, STEPS + 1):
        gradient = aggregate(_FeatureBags.gradient, params)
        gradient[:-2] += L1_PENALTY
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params -= LEARNING_RATE * direction
        params[:-2] = params[:-2].clip(min=0)

    weights = params[:-2]
    bias = float(params[-2])
    leak = float(np.exp(params[-1]))
    scale = float(SCALES[np.argmin(aggregate(_FeatureBags.errors, params))])
    return ToxicityModel(features, weights, bias, leak * scale, scale)
