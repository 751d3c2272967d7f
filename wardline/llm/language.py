"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted on a bounded sample using
follow-the-regularised-leader with an elastic-net penalty (FTRL-Proximal; McMahan et al., 2013): shards of the
sample are trained in parallel Spark tasks, and separate tasks average their states after each epoch. A held-out
split of the sample is then used to calibrate the probabilities with temperature scaling.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.numbers import uniform_hash
from wardline.llm.arrays import iter_chunk_slices, is_run_start, iter_text_chunks
from wardline.llm.documents import stored
from wardline.operators.frames import inline_table
from wardline.operators.joins import join_lookup
from wardline.operators.ordering import top_rows
from wardline.scratch import discarding_intermediates

UNDETERMINED = "und"
PREDICTION_TYPE = "lang string, score double"

MAX_NGRAM_LENGTH = 4
# Hash n-grams into a fixed feature space to bound the size of every table that is collected or sent to tasks.
FEATURE_BITS = 18
FEATURES = 2**FEATURE_BITS
# The intercept is modelled as an extra feature with this constant value.
INTERCEPT_VALUE = 0.1
# 2**32 divided by the golden ratio, made odd.
HASH_MULTIPLIER = 0x9E3779B1
# The optimizer state is stored as a DataFrame with one row per block of this many features.
FEATURES_PER_BLOCK = 2**13
STATE_SCHEMA = "shard int, block int, state binary"
TEMPERATURES = np.geomspace(0.02, 20, 301)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and limits for training a language identification model.

    At most ``examples_per_language`` distinct, untruncated texts are sampled per language, and one in
    ``calibration_every`` is held out for temperature scaling. ``alpha`` and ``beta`` control the FTRL learning
    rates; ``l1`` and ``l2`` are the regularization strengths. The fitted model is sent to every task and takes up
    to 1 MB per language, so training fails if there are more than ``max_languages`` distinct labels.
    """

    examples_per_language: int = 3000
    calibration_every: int = 8
    shards: int = 6
    epochs: int = 3
    alpha: float = 1.0
    beta: float = 0.02
    l1: float = 0.005
    l2: float = 0.01
    seed: int = 0
    max_languages: int = 256


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted model. ``weights`` has one row per language and one column per L1-selected feature in ``features``."""

    languages: tuple[str, ...]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, text: Column) -> Column:
        """Predict the most likely ``lang`` of the full, untruncated text, with its probability as ``score``.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        Ties resolve to the language that sorts first.
        """

        @F.arrow_udf(PREDICTION_TYPE)
        def predict_language(texts: pa.Array) -> pa.Array:
            probabilities = _softmax(self.logits(texts) / self.temperature)
            is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
            best_indices = np.where(
                is_valid, probabilities.argmax(axis=1), len(self.languages)
            )
            labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
            return pa.StructArray.from_arrays(
                [labels, probabilities.max(axis=1) * is_valid], ["lang", "score"]
            )

        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
            )
        return predict_language(F.when(has_letter(text), text))

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Compute uncalibrated logits, with one row per text in the batch."""
        feature_to_column = np.full(FEATURES + 1, len(self.features), np.int32)
        feature_to_column[self.features] = np.arange(len(self.features))
        padded_weights = np.pad(self.weights, ((0, 0), (0, 1)))
        logits = np.empty((len(texts), len(self.languages)))
        for row_slice in iter_chunk_slices(texts):
            offsets, features, values = _tf_idf(texts[row_slice], self.idf)
            columns = feature_to_column[features]
            for lang_idx, weights in enumerate(padded_weights):
                logits[row_slice, lang_idx] = np.add.reduceat(
                    weights.take(columns) * values, offsets[:-1], dtype=float
                )
        return logits


def has_letter(text: Column) -> Column:
    """Check whether the text contains a letter in any script. Returns false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


@discarding_intermediates()
def fit_language_model(
    labelled: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows with a null label or no letters.

    The result is independent of row order and partitioning. Duplicate rows count toward document frequencies but
    are deduplicated in the training sample. Empty input produces a model with no languages.
    """
    valid_df = (
        labelled.select("text", F.col("lang").cast("string"))
        .dropna()
        .filter(has_letter(F.col("text")))
    )
    sample_df = stored(_sample_per_language(valid_df, training))
    languages = tuple(
        sorted(
            row.lang
            for row in sample_df.select("lang")
            .distinct()
            .take(training.max_languages + 1)
        )
    )
    if len(languages) > training.max_languages:
        raise ValueError(
            f"the labels name more than max_languages, {training.max_languages}, languages"
        )
    if not languages:
        return LanguageModel((), np.ones(0), np.ones(0, np.int64), np.ones((0, 0)))

    examples_df = sample_df.withColumn(
        "label", F.array_position(F.lit(list(languages)), F.col("lang")) - 1
    )
    is_holdout = F.col("draw") % training.calibration_every == 0
    idf = _inverse_document_frequencies(valid_df)
    model = LanguageModel(
        languages,
        idf,
        *_fit_weights(examples_df.filter(~is_holdout), len(languages), idf, training),
    )
    return replace(
        model, temperature=_fit_temperature(examples_df.filter(is_holdout), model)
    )


def filter_by_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose text contains a letter and whose predicted language scores at least ``min_score``.

    If the model has no languages, only the letter check applies. Rows are returned unchanged, including duplicates.
    """
    text = F.col("text")
    is_confident = (
        model.predict(text)["score"] >= min_score if model.languages else F.lit(True)
    )
    return docs.filter(has_letter(text) & is_confident)


def _sample_per_language(df: DataFrame, training: TrainingConfig) -> DataFrame:
    """Sample the lowest-hash texts per language, ranked by ``draw``. Shuffles only about the sample size."""
    hashed_df = df.withColumn("ticket", uniform_hash(training.seed, F.col("text")))
    fractions_df = hashed_df.groupBy("lang").agg(
        (
            1.1 * training.examples_per_language / F.approx_count_distinct("ticket")
        ).alias("share")
    )
    candidates_df = join_lookup(hashed_df, stored(fractions_df), ["lang"]).filter(
        F.col("ticket") < F.col("share")
    )
    deduped_df = candidates_df.select("lang", "ticket", "text").dropDuplicates(
        ["lang", "ticket"]
    )
    return top_rows(
        deduped_df, ["lang"], ["ticket"], training.examples_per_language, "draw"
    )


def _inverse_document_frequencies(df: DataFrame) -> np.ndarray:
    """Compute smoothed IDF from one count array per partition. The intercept's count is the number of texts."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FEATURES + 1, np.int64)
        for chunk in iter_text_chunks(batches):
            counts += np.bincount(
                _ngram_counts(chunk["text"])[1], minlength=len(counts)
            )
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts_df = df.select("text").mapInArrow(
        count_doc_frequencies, "feature bigint, texts bigint"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    frequencies = np.zeros(FEATURES + 1)
    frequencies[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (np.log((1 + frequencies[FEATURES]) / (1 + frequencies)) + 1).astype(
        np.float32
    )


def _fit_weights(
    train_df: DataFrame, num_languages: int, idf: np.ndarray, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Run FTRL and return the nonzero features and their weights. State is ``z`` and ``n`` per feature and language."""
    sharded_df = train_df.withColumn("shard", F.col("draw") % training.shards)
    shard_ids = [
        shard_id for (shard_id,) in sharded_df.select("shard").distinct().collect()
    ]
    state_shape = (-1, FEATURES_PER_BLOCK, 2, num_languages)

    def deserialize_state(table: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(table["state"].to_pylist()), np.float32).reshape(
            state_shape
        )

    def serialize_state(
        shard_id: int, block_ids: Sequence[int], states: Iterable[np.ndarray]
    ) -> pa.Table:
        keys = {
            "shard": np.full(len(block_ids), shard_id, np.int32),
            "block": np.array(block_ids, np.int32),
        }
        return pa.table(
            keys
            | {"state": pa.array([state.tobytes() for state in states], pa.binary())}
        )

    def train_shard(examples: pa.Table, shared_state: pa.Table) -> pa.Table:
        examples = examples.sort_by(
            [("draw", "ascending"), ("ticket", "ascending"), ("label", "ascending")]
        )
        blocks = np.zeros(
            (FEATURES // FEATURES_PER_BLOCK + 1, *state_shape[1:]), np.float32
        )
        blocks[shared_state["block"].to_numpy()] = deserialize_state(shared_state)
        local_state = blocks.reshape(-1, 2, num_languages)
        for chunk in iter_text_chunks(examples.to_batches()):
            offsets, features, values = _tf_idf(chunk["text"], idf)
            for (start, end), label in zip(
                pairwise(offsets), chunk["label"].to_pylist(), strict=True
            ):
                active = features[start:end]
                local_state[active] = _ftrl_step(
                    local_state[active], values[start:end], label, training
                )
        return serialize_state(examples["shard"][0].as_py(), range(len(blocks)), blocks)

    def average_states(table: pa.Table) -> pa.Table:
        return serialize_state(
            0,
            [table["block"][0].as_py()],
            [deserialize_state(table.sort_by("shard")).mean(axis=0)],
        )

    def extract_weights(row: pa.Table) -> pa.Table:
        weights = _ftrl_weights(deserialize_state(row)[0], training)
        nonzero = np.flatnonzero(weights.any(axis=1))
        weight_lists = pa.ListArray.from_arrays(
            np.arange(len(nonzero) + 1) * num_languages, weights[nonzero].ravel()
        )
        return pa.table(
            {
                "feature": row["block"][0].as_py() * FEATURES_PER_BLOCK + nonzero,
                "weights": weight_lists,
            }
        )

    state_df = inline_table(train_df.sparkSession, [], STATE_SCHEMA)
    for _ in range(training.epochs):
        replicated_state = state_df.withColumn(
            "shard", F.explode(F.lit(shard_ids))
        ).groupBy("shard")
        shard_states_df = (
            sharded_df.groupBy("shard")
            .cogroup(replicated_state)
            .applyInArrow(train_shard, STATE_SCHEMA)
        )
        state_df = stored(
            shard_states_df.groupBy("block").applyInArrow(average_states, STATE_SCHEMA)
        )
    model = (
        state_df.groupBy("block")
        .applyInArrow(extract_weights, "feature bigint, weights array<float>")
        .toArrow()
    )
    features, weights = (
        column.combine_chunks() for column in model.sort_by("feature").columns
    )
    return features.to_numpy(), np.ascontiguousarray(
        weights.flatten().to_numpy().reshape(-1, num_languages).T
    )


def _ftrl_weights(state: np.ndarray, training: TrainingConfig) -> np.ndarray:
    """Compute the weights minimizing the cumulative linearized loss plus penalties. ``|z| <= l1`` gives exactly 0."""
    z, n = state[:, 0], state[:, 1]
    thresholded_z = z - np.clip(z, -training.l1, training.l1)
    return -thresholded_z / (
        (training.beta + np.sqrt(n)) / training.alpha + training.l2
    )


def _ftrl_step(
    state: np.ndarray, values: np.ndarray, label: int, training: TrainingConfig
) -> np.ndarray:
    """Apply the FTRL update for one example and return the new state of its features."""
    z = state[:, 0]
    n = state[:, 1]
    weights = _ftrl_weights(state, training)
    error = _softmax((values[:, None] * weights).sum(axis=0))
    error[label] -= 1
    gradient = values[:, None] * error
    new_n = n + gradient**2
    return np.stack(
        [
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / training.alpha * weights,
            new_n,
        ],
        axis=1,
    )


def _fit_temperature(holdout_df: DataFrame, model: LanguageModel) -> float:
    """Find the temperature minimizing cross-entropy. Label smoothing avoids overconfidence on an error-free holdout."""

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = model.logits(batch["text"])
            targets = np.eye(len(model.languages))[batch["label"].to_numpy()]
            targets = (num_examples * targets + 1 / len(model.languages)) / (
                num_examples + 1
            )
            losses = [
                -(targets * np.log(_softmax(logits / t) + 1e-300)).sum()
                for t in TEMPERATURES
            ]
            yield pa.record_batch({"temperature": TEMPERATURES, "loss": losses})

    if not (num_examples := holdout_df.count()):
        return 1.0
    loss_df = (
        holdout_df.mapInArrow(compute_losses, "temperature double, loss double")
        .groupBy("temperature")
        .sum("loss")
    )
    return min(
        loss_df.collect(), key=lambda row: (round(row[1], 6), row.temperature)
    ).temperature


def _ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed n-grams per text. Returns sorted row, feature and count arrays, with each row's intercept last."""
    padded_texts = [
        f" {' '.join((text or '').lower().split())} " for text in texts.to_pylist()
    ]
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)
    row_keys = np.arange(len(padded_texts), dtype=np.uint32) << FEATURE_BITS + 1
    char_row_keys = np.repeat(row_keys, list(map(len, padded_texts)))
    keys = [row_keys | FEATURES]
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[offset:]
        ) * HASH_MULTIPLIER
        start_row_keys = char_row_keys[: len(hashes)]
        keys.append(
            (start_row_keys | hashes >> 32 - FEATURE_BITS)[
                start_row_keys == char_row_keys[offset:]
            ]
        )
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(is_run_start(keys))
    unique_keys = keys[run_starts]
    return (
        unique_keys >> FEATURE_BITS + 1,
        unique_keys & 2 * FEATURES - 1,
        np.diff(run_starts, append=len(keys)),
    )


def _tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized sublinear TF-IDF as CSR row offsets, features and values, plus an intercept per row."""
    rows, features, counts = _ngram_counts(texts)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1, dtype=np.uint32))
    features = features.astype(np.int64)
    values = (1 + np.log(counts.astype(np.float32))) * idf[features]
    values[offsets[1:] - 1] = 0
    values /= np.repeat(
        np.sqrt(np.add.reduceat(values**2, offsets[:-1])), np.diff(offsets)
    )
    values[offsets[1:] - 1] = INTERCEPT_VALUE
    return offsets, features, values


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
