"""Language identification by multinomial logistic regression on character n-grams.

The model is trained with FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty leaves
most weights at exactly zero. Shards of the training set are processed in parallel, and their
optimiser states are averaged after each epoch. Probabilities are then calibrated by temperature
scaling on a holdout set (Guo et al., 2017). Predictions depend only on the text.

Each language has weights only for the n-grams in its own examples, so the optimiser state grows
with the sample size rather than with the number of languages times the number of features.
"""

import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    explode,
    lit,
    pmod,
    xxhash64,
)

from wardcast.llm.arrays import (
    unflatten_lists,
    flat_lists,
    lengths_to_offsets,
    concat_ranges,
)
from wardcast.llm.char_ngrams import (
    N_FEATURES,
    SparseRows,
    inverse_document_frequencies,
    tf_idf,
)
from wardcast.llm.tables import unique_column_name
from wardcast.operators.skew import top_per_group
from wardcast.scratch import staged

UNDETERMINED = "und"
SHARD_EXAMPLES = 1_000
MINI_BATCH_SIZE = 16
HOLDOUT_ONE_IN = 5
TEMPERATURES = np.geomspace(1 / 32, 32, 201)


class LogitTerms(NamedTuple):
    """Sparse terms of a logit matrix: a weight index, feature value and flat output index each."""

    cells: np.ndarray
    values: np.ndarray
    places: np.ndarray
    shape: tuple[int, int]

    def logits(self, weights: np.ndarray) -> np.ndarray:
        products = weights[self.cells] * self.values
        return np.bincount(self.places, products, math.prod(self.shape)).reshape(
            self.shape
        )


class Cells(NamedTuple):
    """CSR sparsity pattern of the weights: feature ``f``'s ``labels`` start at ``offsets[f]``."""

    offsets: np.ndarray
    labels: np.ndarray
    n_languages: int

    def terms(self, rows: SparseRows) -> LogitTerms:
        starts = self.offsets[rows.features]
        n_rows = len(rows.offsets) - 1
        sizes = self.offsets[rows.features + 1] - starts
        cells = concat_ranges(starts, sizes)
        row_starts = np.arange(n_rows) * self.n_languages
        logit_indices = row_starts.repeat(rows.row_sums(sizes)) + self.labels[cells]
        return LogitTerms(
            cells, rows.values.repeat(sizes), logit_indices, (n_rows, self.n_languages)
        )

    def only(self, mask: np.ndarray) -> "Cells":
        return Cells(
            lengths_to_offsets(mask)[self.offsets], self.labels[mask], self.n_languages
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and the FTRL-Proximal update rule.

    ``per_language`` caps the number of distinct training texts per language. ``alpha`` and ``beta``
    control the learning rates, and ``l1`` and ``l2`` are the regularisation strengths.
    """

    per_language: int = 1_000
    passes: int = 3
    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised, linearised cumulative loss."""
        z, grad_sq_sum = state
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def learn(self, state: np.ndarray, terms: LogitTerms, labels: np.ndarray) -> None:
        """Apply one mini-batch update in place, touching only the cells of the batch's features."""
        active_cells, local_indices = np.unique(terms.cells, return_inverse=True)
        z, grad_sq_sum = active_state = state[:, active_cells]
        weights = self.weights(active_state)
        errors = np.exp(
            _log_softmax(terms._replace(cells=local_indices).logits(weights))
        )
        errors[np.arange(len(labels)), labels] -= 1
        gradient = np.bincount(
            local_indices, errors.ravel()[terms.places] * terms.values
        )
        sigma = (np.sqrt(grad_sq_sum + gradient**2) - np.sqrt(grad_sq_sum)) / self.alpha
        state[:, active_cells] = (
            z + gradient - sigma * weights,
            grad_sq_sum + gradient**2,
        )


@dataclass(frozen=True)
class LanguageModel:
    """Sparse language classifier. ``weights`` has one non-zero entry for each of the ``cells``."""

    languages: list[str]
    idf: np.ndarray
    cells: Cells
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, rows: SparseRows) -> np.ndarray:
        return self.cells.terms(rows).logits(self.weights)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        predictions, scores = [], []
        for rows, has_letter in tf_idf(texts, self.idf):
            probs = np.exp(_log_softmax(self.logits(rows) / self.temperature))
            top_languages = np.array(self.languages, object)[probs.argmax(axis=1)]
            is_identified = has_letter & (top_languages != UNDETERMINED)
            predictions += np.where(is_identified, top_languages, UNDETERMINED).tolist()
            scores += (is_identified * probs.max(axis=1)).tolist()
        columns = [pa.array(predictions, pa.string()), pa.array(scores, pa.float64())]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def train(docs: DataFrame, config: TrainingConfig = TrainingConfig()) -> LanguageModel:
    """Train a classifier on a sample of the rows with non-null ``lang`` and ``text``.

    The IDF is computed over all such rows. If there are none, the model always predicts ``und``.
    """
    labelled = docs.select("lang", "text").dropna()
    cutoffs = _compute_sampling_cutoffs(labelled, config.per_language)
    languages = list(cutoffs) or [UNDETERMINED]
    idf = inverse_document_frequencies(labelled)
    with staged(_sample_examples(labelled, cutoffs, idf)) as examples:
        train_examples = examples.filter("NOT is_held_back")
        cells = _observed_cells(train_examples, len(languages))
        state = np.zeros((2, len(cells.labels)), np.float32)
        n_shards = math.ceil(train_examples.count() / SHARD_EXAMPLES)
        for epoch in range(config.passes if n_shards else 0):
            state = _train_and_average_shards(
                train_examples, cells, state, config, n_shards, epoch
            )

        weights = config.weights(state)
        model = LanguageModel(
            languages, idf, cells.only(weights != 0), weights[weights != 0]
        )
        return replace(
            model, temperature=_fit_temperature(examples.filter("is_held_back"), model)
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its probability as ``score`` for each document.

    Text that is null or has no letters gets ``und`` with a score of 0. Ties are broken by language
    name. Duplicate rows are preserved, and empty input gives an empty result.
    """
    return docs.select("doc_id", _prediction_column(docs, model).alias("best")).select(
        "doc_id", "best.*"
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. ``und`` rows are always dropped.
    """
    temp_name = unique_column_name(docs, "best")
    prediction = col(temp_name)
    allowed = set(model.languages if languages is None else languages)
    is_accepted = prediction.lang_pred.isin(allowed - {UNDETERMINED}) & (
        prediction.score >= min_score
    )
    return (
        docs.withColumn(temp_name, _prediction_column(docs, model))
        .filter(is_accepted)
        .drop(temp_name)
    )


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    return predict_language("text")


def _sampling_hash() -> Column:
    """Hash the text, so duplicates count once and cannot leak across the train/holdout split."""
    return xxhash64("text").alias("draw")


def _compute_sampling_cutoffs(labelled: DataFrame, max_samples: int) -> dict[str, int]:
    """Return the largest of each language's ``max_samples`` smallest hashes, sorted by language.

    Hashes are uniform, so the cutoff can be estimated from the number of texts. Only hashes below
    about twice that quantile are ranked, regardless of how many texts the language has.
    """
    with staged(labelled.select("lang", _sampling_hash()).distinct()) as hashes:
        counts = hashes.groupBy("lang").count().collect()
        limits = {
            lang: min(2**64 * (2 * max_samples + 50) // n, 2**64 - 1) - 2**63
            for lang, n in counts
        }
        candidates = hashes.filter(col("draw") <= _lookup_by_language(limits))
        sampled = top_per_group(candidates, ["lang"], ["draw"], max_samples)
        return dict(sorted(sampled.groupBy("lang").max("draw").collect()))


def _lookup_by_language(values: dict[str, int]) -> Column:
    lookup = create_map(*map(lit, chain.from_iterable(values.items())))
    return lookup.cast("map<string, long>")[col("lang")]


def _sample_examples(
    labelled: DataFrame, cutoffs: dict[str, int], idf: np.ndarray
) -> DataFrame:
    """Sample and vectorise the texts up to each language's hash cutoff, flagging the holdout set.

    The example at the cutoff is never held out, so every language has training data.
    """

    @arrow_udf("features array<int>, values array<float>")
    def vectorise(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_to_arrow(rows) for rows, _ in tf_idf(texts, idf)])

    labels = {language: label for label, language in enumerate(cutoffs)}
    text_hash = col("draw")
    cutoff = _lookup_by_language(cutoffs)
    sample = (
        labelled.select("*", _sampling_hash())
        .filter(text_hash <= cutoff)
        .dropDuplicates(["lang", "draw"])
    )
    return sample.select(
        text_hash,
        ((text_hash % HOLDOUT_ONE_IN == 0) & (text_hash < cutoff)).alias(
            "is_held_back"
        ),
        _lookup_by_language(labels).alias("label"),
        vectorise("text").alias("vector"),
    )


def _observed_cells(examples: DataFrame, n_languages: int) -> Cells:
    cell = col("feature").cast("long") * n_languages + col("label")
    pairs = examples.select("label", explode("vector.features").alias("feature"))
    features, labels = np.divmod(
        np.sort(pairs.select(cell).distinct().toArrow()[0]), n_languages
    )
    return Cells(
        features.searchsorted(np.arange(N_FEATURES + 1)),
        labels.astype("i4"),
        n_languages,
    )


def _train_and_average_shards(
    examples: DataFrame,
    cells: Cells,
    state: np.ndarray,
    config: TrainingConfig,
    n_shards: int,
    seed: int,
) -> np.ndarray:
    """Train each shard for one epoch from ``state`` and return the mean of the resulting states."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast((cells, state))

    def train_shard(shard: pa.Table) -> pa.Table:
        layout, initial_state = broadcast_state.value
        local_state = initial_state.copy()
        for batch in shard.sort_by("turn").combine_chunks().to_batches(MINI_BATCH_SIZE):
            terms = layout.terms(_from_arrow(batch["vector"]))
            config.learn(local_state, terms, batch["label"].to_numpy())
        delta = (local_state - initial_state).ravel()
        return pa.table({"cell": np.flatnonzero(delta), "change": delta[delta != 0]})

    shuffle_key = xxhash64("draw", "label", lit(seed))
    sharded = examples.withColumns(
        {"turn": shuffle_key, "shard": pmod(shuffle_key, lit(n_shards))}
    )
    deltas = sharded.groupBy("shard").applyInArrow(
        train_shard, "cell long, change float"
    )
    totals = deltas.groupBy("cell").agg(F.sum("change").alias("change")).toArrow()
    broadcast_state.destroy()
    mean_state = state.copy()
    mean_state.ravel()[totals["cell"].to_numpy()] += (
        totals["change"].to_numpy() / n_shards
    )
    return mean_state


def _fit_temperature(holdout: DataFrame, model: LanguageModel) -> float:
    """Return the value in :data:`TEMPERATURES` that minimises the holdout cross-entropy.

    Returns 1 if the holdout set is empty. Targets are smoothed following Platt (1999); otherwise a
    model with no holdout errors would be calibrated to full confidence.
    """
    n_examples = holdout.count()
    n_languages = len(model.languages)
    if not n_examples:
        return 1.0

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = (
                batch["vector"][n : n + MINI_BATCH_SIZE]
                for n in range(0, len(batch), MINI_BATCH_SIZE)
            )
            logits = np.concatenate(
                [model.logits(_from_arrow(chunk)) for chunk in chunks]
            )
            one_hot = batch["label"].to_numpy()[:, None] == np.arange(n_languages)
            targets = (one_hot * n_examples + 1) / (n_examples + n_languages)
            loss = [-(targets * _log_softmax(logits / t)).sum() for t in TEMPERATURES]
            yield pa.record_batch({"temperature": TEMPERATURES, "loss": loss})

    losses = holdout.mapInArrow(
        compute_losses, "temperature double, loss double"
    ).groupBy("temperature")
    return min(
        losses.agg(F.sum("loss")).collect(), key=lambda row: row[::-1]
    ).temperature


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _to_arrow(rows: SparseRows) -> pa.StructArray:
    lists = [
        unflatten_lists(flat, rows.offsets)
        for flat in (rows.features.astype("i4"), rows.values)
    ]
    return pa.StructArray.from_arrays(lists, ["features", "values"])


def _from_arrow(vectors: pa.StructArray) -> SparseRows:
    (features, offsets), (values, _) = map(flat_lists, vectors.flatten())
    return SparseRows(offsets, features, values)
