"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed to rows of an embedding table. A document's
embeddings are averaged, and a softmax layer outputs the probability that it is high quality. Both
layers are trained with SGD on a bounded sample; scoring is a single pass with no shuffle.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr, octet_length

from saldora.llm.batches import (
    counts_to_offsets,
    prepare_workers,
    iter_strings,
    text_slices,
)
from saldora.llm.frames import bounded_sample, column
from saldora.llm.words import GOLDEN_RATIO_64, Words, is_space, mix64
from saldora.operators.skew import broadcast_or_salted_join
from saldora.session import checkpoint, checkpoint_as_table

BUCKET_BITS = 18
DIMENSIONS = 8
CHARACTER_NGRAMS = (2, 3, 4)
EMBEDDING_RATE, OUTPUT_RATE = 30.0, 0.03

# Reserved embedding indices: end of text, and any bigram of two identical words.
END, STUTTER = 0, 1

# Zero vectors added to every average, so that very short texts are smoothed towards the prior.
NEUTRAL_FEATURES = 4

FEATURE_DTYPE = np.dtype([("row", np.int32), ("weight", np.float32)])


@dataclass(frozen=True)
class QualityModel:
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @property
    def scores(self) -> Callable[[pa.Array], np.ndarray]:
        """A scoring function that maps texts to their probability of being high quality.

        The layers are linear, so it only needs each embedding's contribution to the log-odds.
        """
        effects = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        return partial(_chances, effects, float(self.bias[1] - self.bias[0]))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 2500,
    max_bytes: int = 16 << 20,
    steps: int = 8000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train on a deterministic sample capped at ``max_examples`` texts and ``max_bytes`` bytes.

    The text is the model's only input; other columns are ignored. Labels other than 0 and 1, null
    ids and labels with no matching document are dropped. Rows are deduplicated and null text is
    treated as empty. A text that exceeds the remaining byte budget is skipped, not truncated. With
    no training examples, the model scores everything 0.5.
    """
    texts = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    targets = labels.select(
        column(id_column).alias("id"), column(label_column).alias("label")
    )
    labelled = broadcast_or_salted_join(
        texts.select("id"), targets.filter("label in (0, 1)"), ["id"]
    ).distinct()
    sampled_labels = broadcast(
        bounded_sample(checkpoint(labelled), ["id", "label"], max_examples)
    )
    examples = checkpoint_as_table(
        texts.join(sampled_labels, "id").selectExpr(
            "xxhash64(id, label, text) as draw",
            "coalesce(text, '') as text",
            "int(label) as label",
        )
    ).dropDuplicates(["draw"])
    sample_keys, remaining_bytes = [], max_bytes
    sizes = examples.select("draw", octet_length("text")).sort("draw")
    for key, size in sizes.take(max_examples):
        if size <= remaining_bytes:
            sample_keys.append(key)
            remaining_bytes -= size
    in_sample = expr(
        f"draw in ({', '.join(['null', *(f'{key}L' for key in sample_keys)])})"
    )
    sample = sorted(examples.filter(in_sample).collect())
    return _train_sgd(
        _build_examples(row.text for row in sample),
        [row.label for row in sample],
        steps,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability, from 0 to 1, that each text is high quality.

    All rows are preserved, including duplicates, and an existing ``score`` is overwritten.
    Identical texts get the same score, null is scored as empty text, and long texts are never
    truncated. Empty input returns an empty DataFrame.
    """
    prepare_workers(docs.sparkSession)
    broadcast_scorer = docs.sparkSession.sparkContext.broadcast(model.scores)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_scorer.value(texts))

    return docs.withColumn("score", score(column(text_column)))


def _chances(effects: np.ndarray, prior: float, texts: pa.Array) -> np.ndarray:
    log_odds = np.full(len(texts), prior)
    for start, end in text_slices(texts):
        for weight, indices, offsets in _extract_features(texts[start:end]):
            sums = np.add.reduceat(
                effects.take(indices), offsets[:-1], dtype=np.float64
            )
            log_odds[start:end] += weight * sums / (np.diff(offsets) + NEUTRAL_FEATURES)
    return (1 + np.tanh(log_odds / 2)) / 2


def _train_sgd(
    examples: Sequence[np.ndarray], labels: Sequence[int], steps: int
) -> QualityModel:
    """Minimise cross-entropy using SGD with a linearly decaying learning rate.

    Steps alternate between classes because low-quality examples are rare. Each step applies 50%
    dropout to the example's hashed features to avoid overfitting a small sample.
    """
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    output = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    indices_by_class = [
        np.flatnonzero(np.equal(labels, label)) for label in sorted(set(labels))
    ]
    for step, class_indices in zip(range(steps), cycle(indices_by_class)):
        example_idx = rng.choice(class_indices)
        indices = examples[example_idx]["row"]
        weights = examples[example_idx]["weight"]
        keep_probs = np.where(indices > STUTTER, np.float32(0.5), np.float32(1))
        keep_mask = rng.random(len(indices)) < keep_probs
        indices = indices[keep_mask]
        weights = (weights / keep_probs)[keep_mask]
        vectors = embeddings.take(indices, axis=0)
        doc_vector = weights @ vectors
        logits = doc_vector @ output + bias
        gradient = np.exp(logits - np.logaddexp(*logits))
        gradient[labels[example_idx]] -= 1
        gradient *= 1 - step / steps
        embeddings[indices] = vectors - np.outer(
            weights, EMBEDDING_RATE * (output @ gradient)
        )
        output -= OUTPUT_RATE * np.outer(doc_vector, gradient)
        bias -= OUTPUT_RATE * gradient
    return QualityModel(embeddings, output, bias)


def _build_examples(texts: Iterable[str]) -> list[np.ndarray]:
    """Return each text's embedding indices and their pooling weights.

    The results share one buffer because, unlike many small ones, it is returned to the OS when freed.
    """
    buffer, counts = bytearray(), []
    for text in texts:
        features = list(_extract_features(pa.array([text], pa.string())))
        indices, inverse = np.unique(
            np.concatenate([idx for _, idx, _ in features]), return_inverse=True
        )
        weights = [
            np.full(len(idx), weight / (len(idx) + NEUTRAL_FEATURES))
            for weight, idx, _ in features
        ]
        summed_weights = np.bincount(inverse, np.concatenate(weights))
        buffer += np.rec.fromarrays([indices, summed_weights], FEATURE_DTYPE).tobytes()
        counts.append(len(indices))
    return np.split(
        np.frombuffer(buffer, FEATURE_DTYPE), counts_to_offsets(counts)[1:-1]
    )


def _extract_features(
    texts: pa.Array,
) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
    """Yield the pooling weight, embedding indices and per-text offsets of each feature type."""
    words = Words(texts)
    offsets = words.bounds + np.arange(len(words.bounds))
    hashes = np.insert(words.hashes, words.bounds[1:], END)
    yield 1 / 3, (hashes >> 64 - BUCKET_BITS).view(np.int64), offsets

    next_hashes = np.roll(hashes, -1)
    bigrams = (mix64(hashes * GOLDEN_RATIO_64 + next_hashes) >> 64 - BUCKET_BITS).view(
        np.int64
    )
    bigrams[hashes == next_hashes] = STUTTER
    bigrams[offsets[1:] - 1] = END
    yield 1 / 3, bigrams, offsets

    padded = [f" {text} " for text in iter_strings(texts)]
    offsets = counts_to_offsets([len(text) for text in padded])
    codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).copy()
    codepoints[is_space(codepoints)] = ord(" ")
    ngrams = np.zeros_like(codepoints)
    for length in range(1, max(CHARACTER_NGRAMS) + 1):
        ngrams = (
            (ngrams ^ ngrams >> 15) + np.roll(codepoints, 1 - length)
        ) * np.uint32(GOLDEN_RATIO_64 >> 32)
        ngrams[
            np.maximum(offsets[1:, None] - np.arange(1, length), offsets[:-1, None])
        ] = END
        if length in CHARACTER_NGRAMS:
            indices = (ngrams >> 32 - BUCKET_BITS).astype(np.int64)
            yield 1 / 3 / len(CHARACTER_NGRAMS), indices, offsets
