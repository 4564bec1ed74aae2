"""A toxicity classifier with counterfactual logit pairing (Garg et al., AIES 2019).

Abusive text often names its targets, so a naive classifier learns to treat identity terms as toxic. To reduce this
bias, each labelled passage that contains an identity term is paired with variants that swap the term, and the loss
penalises any difference between their scores.

The model is a logistic regression over words and their character n-grams, hashed into a fixed feature space. A
document's score is its maximum passage score, so long texts neither dilute abuse nor accumulate score from harmless
words. Spark computes an evidence weight per feature and finds each sampled document's highest-scoring passage; only
those passages go to the optimiser. Features with less evidence are regularised more (Wang and Manning, ACL 2012).
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmark.llm.batches import (
    get_bytes_and_offsets,
    to_list_array,
    map_texts,
    sizes_to_offsets,
    is_group_start,
    split_batches,
    explode_indices,
)
from schoolmark.llm.columns import ALPHANUMERIC, text_or_empty
from schoolmark.llm.frames import (
    broadcast_if_small,
    checkpoint_and_clean_shuffles,
    with_struct_fields,
)
from schoolmark.llm.words import Words, mix64, split_words
from schoolmark.operators.reshape import union_all

# Terms in the same group are swapped with each other to generate counterfactuals.
IDENTITY_TERMS = (
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "latino",
        "hispanic",
        "arab",
        "african",
        "european",
        "indigenous",
    ),
    (
        "mexican",
        "american",
        "chinese",
        "indian",
        "nigerian",
        "turkish",
        "russian",
        "canadian",
    ),
    (
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "queer",
        "straight",
        "heterosexual",
        "homosexual",
    ),
    ("woman", "man", "girl", "boy", "female", "male"),
    ("women", "men", "girls", "boys"),
    ("immigrants", "refugees", "migrants", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "teenage"),
)
# Also substituted for every identity term, so that mentioning a group scores the same as mentioning none.
NEUTRAL_TERM = "other"

# Feature hashing caps the model size regardless of the corpus.
FEATURE_BITS = 24
WEIGHT_UNIT = 2**-20
# N-grams are extracted from a word's UTF-8 bytes, padded with a space on each side.
GRAM_BYTES = (5, 6, 7, 8)
# Cap on a feature's count per document when computing evidence weights.
MAX_COUNT_PER_DOCUMENT = 4
# Controls how quickly evidence decays for features that are not significantly more frequent in toxic documents.
EVIDENCE_SHARPNESS = 4
COUNTERFACTUALS_PER_PASSAGE = 3
ROUGH_STEPS, FINAL_STEPS, STEP_SIZE = 30, 150, 0.1

_WORST_PASSAGE_TYPE = pa.struct([("logit", pa.float64()), ("passage", pa.string())])


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. The optimiser gets at most `sample_docs` documents per class, with `passage_words` words each."""

    sample_docs: int = 5000
    passage_words: int = 128
    pairing_weight: float = 1.0
    shrinkage: float = 0.02
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


DEFAULT_TRAINING_CONFIG = TrainingConfig()


class ToxicityModel(NamedTuple):
    """A passage's logit is the bias plus the feature weights of each distinct word (see `extract_features`).

    `features` is sorted in ascending order. Unlisted features have zero weight.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    passage_words: int


class _SparseBinaryMatrix:
    """A sparse matrix with a 1 at each given (row, column) coordinate."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, n_rows: int) -> None:
        rows, self._columns = np.divmod(np.sort(rows << 32 | columns), 1 << 32)
        self._starts = np.flatnonzero(is_group_start(rows))
        self._filled = rows[self._starts]
        self._terms = np.empty(len(rows))
        self._n_rows = n_rows

    def __matmul__(self, values: np.ndarray) -> np.ndarray:
        sums = np.zeros(self._n_rows)
        sums[self._filled] = np.add.reduceat(
            values.take(self._columns, out=self._terms, mode="clip"), self._starts
        )
        return sums


class _DesignMatrix:
    """A passage-feature matrix, stored as the product of much smaller passage-word and word-feature matrices."""

    def __init__(self, passages: Sequence[str], features: np.ndarray) -> None:
        words = _tokenize(pa.array(passages, pa.string()))
        (passage_idx, passage_word_ids), (word_ids, feature_ids) = _distinct_words(
            words
        ), extract_features(words.vocabulary)
        is_known = np.isin(feature_ids, features)
        n_words = len(words.vocabulary)
        word_ids = word_ids[is_known]
        feature_ids = np.searchsorted(features, feature_ids[is_known])
        self._factors = _SparseBinaryMatrix(
            passage_idx, passage_word_ids, len(passages)
        ), _SparseBinaryMatrix(word_ids, feature_ids, n_words)
        self._transposed = _SparseBinaryMatrix(
            feature_ids, word_ids, len(features)
        ), _SparseBinaryMatrix(passage_word_ids, passage_idx, n_words)

    def logits(self, weights: np.ndarray) -> np.ndarray:
        return self._factors[0] @ (self._factors[1] @ weights)

    def gradient(self, logit_grads: np.ndarray) -> np.ndarray:
        return self._transposed[0] @ (self._transposed[1] @ logit_grads)


class Objective:
    """Class-balanced log loss, plus the mean squared logit gap of counterfactual pairs, plus an L2 penalty.

    The parameters are one coefficient per feature, then the bias. A feature's weight is its coefficient times its evidence.
    """

    def __init__(
        self,
        evidence: ToxicityModel,
        passages: Sequence[str],
        labels: np.ndarray,
        config: TrainingConfig,
    ) -> None:
        pairs = list(generate_counterfactuals(passages, config.identity_terms))
        self._originals = np.array([index for index, _ in pairs], np.int64)
        self._design = _DesignMatrix(passages, evidence.features)
        self._swapped = _DesignMatrix([text for _, text in pairs], evidence.features)
        self._evidence = evidence.weights
        self._toxic = labels
        self._shares = 0.5 / np.bincount(labels)[labels]
        self._pairing = config.pairing_weight / max(len(pairs), 1)
        self._shrinkage = config.shrinkage / len(passages)

    def loss_and_gradient(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        coefficients = parameters[:-1]
        bias = parameters[-1]
        weights = coefficients * self._evidence
        logits = self._design.logits(weights) + bias
        logit_gaps = logits[self._originals] - self._swapped.logits(weights) - bias
        loss = (
            self._shares @ (np.logaddexp(0, logits) - self._toxic * logits)
            + self._pairing * logit_gaps @ logit_gaps
        )

        logit_grads = self._shares * (0.5 + 0.5 * np.tanh(logits / 2) - self._toxic)
        pairing_grads = 2 * self._pairing * logit_gaps
        gradient = self._design.gradient(
            logit_grads + np.bincount(self._originals, pairing_grads, len(logits))
        )
        gradient = (
            gradient - self._swapped.gradient(pairing_grads)
        ) * self._evidence + self._shrinkage * coefficients
        return loss + self._shrinkage * coefficients @ coefficients / 2, np.append(
            gradient, logit_grads.sum()
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> ToxicityModel:
    """Fit the model on a deterministic sample of the documents in `labels` (`doc_id`, `toxic` 0 or 1).

    Label rows containing a null are ignored, and conflicting labels resolve to 1. Duplicate ids resolve to the maximum
    text, and identical texts are deduplicated. If either class has no examples, every text gets the same low score.
    """
    sample = _sample_labelled_docs(docs, labels, config.sample_docs)
    model = evidence = _compute_evidence_weights(sample, config)
    # The first pass selects passages by evidence weights alone; the second uses the rough fit from the first.
    for steps in (ROUGH_STEPS, FINAL_STEPS) if len(evidence.features) else ():
        passage = map_texts(
            F.col("text"),
            partial(_build_worst_passage_finder, model),
            _WORST_PASSAGE_TYPE,
        )["passage"]
        examples = sample.select(passage.alias("passage"), "toxic").toArrow()
        model = _fit(
            evidence,
            examples.sort_by([("passage", "ascending"), ("toxic", "ascending")]),
            config,
            steps,
        )
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity`, a score from 0 to 1, and `worst_passage`, the lowercased words of the highest-scoring passage.

    Every passage in the text is scored, and ties go to the earliest. Texts with no weighted words, including null
    and empty ones, get the minimum score and an empty passage. Rows are scored independently, so duplicate rows
    and null ids need no special handling. Empty input returns no rows. Existing output columns are
    overwritten.
    """
    worst_passage = map_texts(
        text_or_empty(),
        partial(_build_worst_passage_finder, model),
        _WORST_PASSAGE_TYPE,
    )
    toxicity = 1 / (1 + F.exp(-worst_passage["logit"]))
    return with_struct_fields(
        docs,
        F.struct(
            toxicity.alias("toxicity"), worst_passage["passage"].alias("worst_passage")
        ),
    )


def extract_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return (word id, feature id) pairs by hashing each word in a binary array, along with its n-grams."""
    content, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(b"", vocabulary, b"", b" ")
    )
    word_ids, positions = explode_indices(np.diff(offsets))
    remaining_bytes = np.diff(offsets)[word_ids] - positions
    vocab_ids = np.arange(len(vocabulary))
    byte_windows = np.ndarray(
        len(content), "<u8", np.append(content, np.zeros(8, np.uint8)), strides=1
    )

    feature_word_ids = [vocab_ids]
    hashes = [Words(vocabulary, vocab_ids, offsets).hashes()]
    for size in GRAM_BYTES:
        feature_word_ids.append(word_ids[remaining_bytes >= size])
        hashes.append(
            mix64(mix64(byte_windows[remaining_bytes >= size] << 64 - 8 * size))
        )
    return np.concatenate(feature_word_ids), (
        np.concatenate(hashes) >> 64 - FEATURE_BITS
    ).view(np.int64)


def generate_counterfactuals(
    passages: Sequence[str], identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[int, str]]:
    """Yield (index, variant) pairs for passages with identity terms: one neutral variant, the rest with terms swapped."""
    rng = np.random.default_rng(0)
    replacements = {
        term: [other for other in group if other != term] or [term]
        for group in identity_terms
        for term in group
    }
    for index, passage in enumerate(passages):
        words = passage.split(" ")
        if not replacements.keys().isdisjoint(words):
            yield index, " ".join(
                NEUTRAL_TERM if word in replacements else word for word in words
            )
            for _ in range(COUNTERFACTUALS_PER_PASSAGE - 1):
                yield index, " ".join(
                    rng.choice(replacements[word]) if word in replacements else word
                    for word in words
                )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    toxic = F.col("toxic").cast("int")
    labels = (
        labels.where(F.isnotnull("doc_id") & toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )
    class_samples = (
        labels.where(toxic == label).orderBy(F.xxhash64("doc_id")).limit(max_per_class)
        for label in (0, 1)
    )
    sampled_labels = checkpoint_and_clean_shuffles(union_all(class_samples))
    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    grouped_by_id = texts.join(broadcast_if_small(sampled_labels), "doc_id").groupBy(
        "doc_id", "toxic"
    )
    return checkpoint_and_clean_shuffles(
        grouped_by_id.agg(F.max("text").alias("text"))
        .select("text", "toxic")
        .distinct()
    )


def _compute_evidence_weights(
    sample: DataFrame, config: TrainingConfig
) -> ToxicityModel:
    """Compute each feature's evidence weight: the softplus of the log of a conservative toxic-to-clean frequency ratio.

    The ratio uses the lower score-interval bound of the toxic count and the upper bound of the clean count (z = 2).
    Only features seen in toxic documents have evidence. Weights are non-negative, so no others could get a weight.
    """
    n_toxic_docs, n_clean_docs = sample.agg(
        F.sum("toxic"), F.sum(1 - F.col("toxic"))
    ).first()
    if not n_toxic_docs or not n_clean_docs:
        return ToxicityModel(
            np.empty(0, np.int64), np.empty(0), -3.0, config.passage_words
        )

    toxic_count = F.sum("toxic")
    clean_count = F.sum("clean")
    ratio = ((F.sqrt(toxic_count + 1) - 1) / (F.sqrt(clean_count + 1) + 1)) ** 2 * (
        n_clean_docs / n_toxic_docs
    )
    counts = sample.mapInArrow(
        _count_features, "feature long, toxic long, clean long"
    ).groupBy("feature")
    feature_stats = counts.agg(
        toxic_count.alias("toxic"), F.log1p(ratio**EVIDENCE_SHARPNESS).alias("evidence")
    )
    feature_stats = checkpoint_and_clean_shuffles(
        feature_stats.where(F.col("toxic") > 0)
    )
    # The L2 penalty already accounts for the sample size, so only relative evidence matters.
    evidence = F.col("evidence") / (
        feature_stats.agg(F.max("evidence")).first()[0] or 1
    )

    # Prune rare features: most weights would round to 0 even if all their examples were misclassified.
    max_gradient = F.col("toxic") / (2 * n_toxic_docs)
    can_be_nonzero = (
        evidence**2 * max_gradient
        >= WEIGHT_UNIT / 2 * config.shrinkage / (n_toxic_docs + n_clean_docs)
    )
    selected_features = (
        feature_stats.where(can_be_nonzero)
        .select("feature", evidence)
        .toArrow()
        .sort_by("feature")
    )
    return ToxicityModel(
        selected_features[0].to_numpy(),
        selected_features[1].to_numpy(),
        -3.0,
        config.passage_words,
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), ALPHANUMERIC)


def _distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, word id) pairs."""
    pairs = np.sort(explode_indices(words.counts)[0] << 32 | words.ids)
    return np.divmod(pairs[is_group_start(pairs)], 1 << 32)


def _features_in_texts(
    words: Words, word_ids: np.ndarray, feature_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand (word id, feature id) pairs into (text index, feature id) pairs for each distinct word in each text."""
    text_idx, text_word_ids = _distinct_words(words)
    features_per_word = np.bincount(word_ids, minlength=len(words.vocabulary))
    pair_idx, positions = explode_indices(features_per_word[text_word_ids])
    return (
        text_idx[pair_idx],
        feature_ids[np.argsort(word_ids, kind="stable")][
            sizes_to_offsets(features_per_word)[text_word_ids][pair_idx] + positions
        ],
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the distinct words containing each feature, capped per document and summed over toxic and clean documents."""
    for batch in split_batches(batches, "text"):
        words = _tokenize(batch["text"])
        text_idx, feature_ids = _features_in_texts(
            words, *extract_features(words.vocabulary)
        )
        pairs, counts = np.unique(feature_ids << 32 | text_idx, return_counts=True)
        feature_ids, text_idx = np.divmod(pairs, 1 << 32)
        labels, counts = batch["toxic"].to_numpy()[text_idx], np.minimum(
            counts, MAX_COUNT_PER_DOCUMENT
        )
        bounds = np.append(
            np.flatnonzero(is_group_start(feature_ids)), len(feature_ids)
        )
        class_counts = [
            np.diff(sizes_to_offsets(counts * class_mask)[bounds])
            for class_mask in (labels, 1 - labels)
        ]
        yield pa.record_batch(
            [feature_ids[bounds[:-1]], *class_counts],
            names=["feature", "toxic", "clean"],
        )


def _build_worst_passage_finder(model: ToxicityModel) -> Callable[[pa.Array], pa.Array]:
    # Integer weights sum exactly, so a score does not depend on the other texts in the batch.
    weights = np.zeros(1 << FEATURE_BITS, np.int32)
    passage_words = model.passage_words
    weights[model.features] = np.rint(model.weights / WEIGHT_UNIT)

    def find_worst_passages(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        parent_idx, feature_ids = extract_features(words.vocabulary)
        word_weights = np.bincount(
            parent_idx, weights[feature_ids], len(words.vocabulary)
        )
        positions = np.flatnonzero(word_weights[words.ids])
        text_idx = words.text_at(positions)
        word_ids = words.ids[positions]
        padded_positions = positions + text_idx * passage_words

        # The highest-scoring passage starts at a weighted word. Each such word contributes to the passages that
        # contain it and start after its previous occurrence.
        word_order = np.argsort(word_ids, kind="stable")
        previous_idx = np.empty(len(positions), np.int64)
        previous_idx[word_order] = np.where(
            is_group_start(word_ids[word_order]), -1, np.roll(word_order, 1)
        )
        first_passage_idx = np.maximum(
            np.searchsorted(
                padded_positions, padded_positions - passage_words, "right"
            ),
            previous_idx + 1,
        )
        contributions = word_weights[word_ids]
        scores = (
            np.cumsum(
                np.bincount(first_passage_idx, contributions, len(positions))
                - contributions
            )
            + contributions
        )

        order = np.lexsort((-scores, text_idx))
        top_idx = order[is_group_start(text_idx[order])]
        logits = np.full(len(texts), model.bias)
        starts = words.offsets[1:].copy()
        logits[text_idx[top_idx]] += scores[top_idx] * WEIGHT_UNIT
        starts[text_idx[top_idx]] = positions[top_idx]
        sizes = np.minimum(words.offsets[1:] - starts, passage_words)
        parent_idx, word_offsets = explode_indices(sizes)
        passages = pc.binary_join(
            to_list_array(
                words.spelled(starts[parent_idx] + word_offsets).cast(pa.string()),
                sizes,
            ),
            " ",
        )
        return pa.StructArray.from_arrays(
            [logits, passages], fields=list(_WORST_PASSAGE_TYPE)
        )

    return find_worst_passages


def _fit(
    evidence: ToxicityModel, examples: pa.Table, config: TrainingConfig, steps: int
) -> ToxicityModel:
    """Minimise the objective with Adam. Weights are clipped at zero, so no word can offset another's toxicity."""
    objective = Objective(
        evidence, examples["passage"].to_pylist(), examples["toxic"].to_numpy(), config
    )
    parameters, first_moment, second_moment = np.zeros((3, len(evidence.features) + 1))
    coefficients = parameters[:-1]
    for step in range(1, steps + 1):
        _, gradient = objective.loss_and_gradient(parameters)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        parameters -= STEP_SIZE * (1 - step / steps) * direction
        np.maximum(coefficients, 0, out=coefficients)
    weights = np.rint(coefficients * evidence.weights / WEIGHT_UNIT) * WEIGHT_UNIT
    return ToxicityModel(
        evidence.features[weights > 0],
        weights[weights > 0],
        parameters[-1],
        evidence.passage_words,
    )
