"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword of +1 and -1 values. For each bit, a linear classifier over hashed character
n-grams separates the +1 languages from the -1 languages. The predicted language is the one whose codeword is nearest
to the classifier outputs under loss-weighted decoding: each bit contributes an exponential loss, weighted by that
classifier's accuracy on that language. Codewords are far apart, so decoding tolerates a few bit errors.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolake.llm import arrays, characters
from cardiolake.llm.documents import readable_text
from cardiolake.llm.tasks import NamedVectors, map_text_batches, pieces, sum_vectors
from cardiolake.llm.texts import Texts
from cardiolake.llm.training import sample_labelled_documents, symmetric_inverse

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 14

_NUM_BUCKETS = 2**BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_EXHAUSTIVE_LANGUAGES = 7
_RIDGE = 1e-3
# The margin that an output of +1 or -1 scales to on long texts, and the letter count at which that margin is halved.
_FULL_MARGIN, _HALF_MARGIN_LETTERS = 5.0, 12


@dataclass(frozen=True)
class LanguageModel:
    """A fitted ECOC language classifier.

    ``codewords`` and ``trust`` (the decoding weights) have one row per language, and ``weights`` has one row per
    n-gram bucket. All three have one column per bit.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of margins to per-language scores: inverse weighted losses, normalized to sum to 1."""
        pos_weights = self.trust * (self.codewords > 0)
        neg_weights = self.trust * (self.codewords < 0)
        inverse_loss = 1 / (
            np.exp(-margins) @ pos_weights.T + np.exp(margins) @ neg_weights.T
        )
        return inverse_loss / inverse_loss.sum(axis=1, keepdims=True)


def design_codewords(n_languages: int, seed: int = 42) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code for few languages, else the best of 50 random codes."""
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, max(2 ** (n_languages - 1), 2))
        return 2 * ((splits >> np.arange(n_languages)[:, None]) & 1) - 1
    rng = np.random.default_rng(seed)
    balanced_code = np.tile(
        np.resize([1, -1], n_languages)[:, None], ceil(10 * log2(n_languages))
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(50))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def fit_language_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_language: int = 5_000,
    max_languages: int = 1_000,
) -> LanguageModel:
    """Fit a language classifier on the full texts of at most ``max_per_language`` ids per ``label`` in ``labels``.

    Rows of ``labels`` with a null ``doc_id`` or ``label`` are ignored, and an id with multiple labels uses the
    maximum. To bound the model size, more than ``max_languages`` distinct labels raises an error. Only aggregated
    sums are collected to the driver.
    """
    string_labels = labels.select("doc_id", F.col("label").cast("string"))
    sample = sample_labelled_documents(
        docs, string_labels, max_per_language, max_languages
    ).rows
    totals = {
        name: total
        for name, total in _sum_by_language(sample, lambda freqs: freqs).items()
        if total.any()
    }
    languages = tuple(sorted(totals))
    if not languages:
        return LanguageModel(
            (),
            np.zeros((0, 1)),
            np.zeros((_NUM_BUCKETS, 1), np.float32),
            np.zeros((0, 1)),
        )

    codewords = design_codewords(len(languages))
    weights = _fit_bit_classifiers(
        np.array([totals[name] / totals[name].sum() for name in languages]), codewords
    )
    sign_counts = _sum_by_language(
        sample, lambda freqs: np.hstack((freqs @ weights > 0, freqs @ weights < 0))
    )
    n_positive, n_negative = np.hsplit(
        np.array([sign_counts[name] for name in languages]), 2
    )
    accuracy = (np.where(codewords > 0, n_positive, n_negative) + 1) / (
        n_positive + n_negative + 2
    )
    return LanguageModel(
        languages, codewords, weights, accuracy / accuracy.sum(axis=1, keepdims=True)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the predicted ``language``, its ``score`` (0 to 1), ``runner_up`` and ``ambiguous`` per row.

    A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``. Ties are broken
    alphabetically. If the text is null or has no letters, or the model has no languages, the result is ``und``,
    ambiguous, with a score of 0. Null and duplicate ids are preserved, other columns are ignored, long texts are not
    truncated, and empty input returns no rows.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    prediction = map_text_batches(
        lambda texts: _identify_batch(texts, model_bc.value, min_score_gap),
        readable_text(),
        "language string, score double, runner_up string, ambiguous boolean",
    )
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def _identify_batch(
    texts: Texts, model: LanguageModel, min_score_gap: float
) -> pa.Array:
    freqs, n_letters = _ngram_frequencies(texts)
    margin_scale = _FULL_MARGIN * n_letters / (n_letters + _HALF_MARGIN_LETTERS)
    scores = (
        model.decode(np.clip(freqs @ model.weights, -1, 1) * margin_scale[:, None])
        * (n_letters > 0)[:, None]
    )
    # Prepend two zero columns so that "und" ranks first or second only when no language with a positive score does.
    scores = np.hstack((np.zeros((len(texts), 2)), scores))
    names = pa.array([UNDETERMINED, UNDETERMINED, *model.languages])
    best, second = np.argsort(-scores, axis=1, kind="stable")[:, :2].T
    score = scores[np.arange(len(texts)), best]
    next_score = scores[np.arange(len(texts)), second]
    return arrays.as_structs(
        language=names.take(best),
        score=score,
        runner_up=names.take(second),
        ambiguous=score - next_score < min_score_gap,
    )


def _ngram_frequencies(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's relative n-gram frequencies by hash bucket, and its letter count.

    Consecutive non-letter characters are collapsed to a single space.
    """
    classes = characters.code_point_classes()
    freqs = np.zeros((len(texts), _NUM_BUCKETS), np.float32)
    n_letters = np.zeros(len(texts))
    for row, text in enumerate(texts.lower().column().to_pylist()):
        code_points = characters.code_points(f" {text} ")
        is_letter = classes.take(code_points) <= characters.CAPITAL
        n_letters[row] = np.count_nonzero(is_letter)
        if n_letters[row]:
            code_points = np.where(is_letter, code_points, ord(" "))[
                np.append(True, is_letter[1:] | is_letter[:-1])
            ]
            ngram_hashes = [code_points * _HASH_MULTIPLIER]
            for offset in range(1, MAX_NGRAM_LENGTH):
                ngram_hashes.append(
                    (ngram_hashes[-1][:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
                )
            buckets = np.concatenate(ngram_hashes) >> (32 - BUCKET_BITS)
            freqs[row] = np.bincount(buckets, minlength=_NUM_BUCKETS)
            freqs[row] *= 1 / len(buckets)
    return freqs, n_letters


def _sum_by_language(
    sample: DataFrame, transform: Callable[[np.ndarray], np.ndarray]
) -> dict[str, np.ndarray]:
    """Apply ``transform`` to the texts' n-gram frequencies and sum the results by language."""

    def sum_batch(batch: pa.RecordBatch) -> NamedVectors:
        for rows, texts in pieces(batch["text"]):
            labels = batch["label"][rows].to_numpy(zero_copy_only=False)
            vectors = transform(_ngram_frequencies(texts)[0])
            yield from (
                (name, vectors[labels == name].sum(axis=0, dtype=np.float64))
                for name in set(labels)
            )

    return sum_vectors(sample.select("label", "text"), sum_batch)


def _fit_bit_classifiers(profiles: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Fit least-squares weights for each bit, mapping each language's mean n-gram frequencies to its codeword value.

    The variance of an n-gram's count is proportional to its frequency, so its weight is penalised by that frequency.
    This minimizes output variance on short texts. The system is solved in dual form, with one equation per language.
    """
    scaled = profiles / (profiles.sum(axis=0) + 0.1 / _NUM_BUCKETS)
    kernel = scaled @ profiles.T + _RIDGE * np.eye(len(profiles))
    return (scaled.T @ (symmetric_inverse(kernel) @ codewords)).astype(np.float32)
