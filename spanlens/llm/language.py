"""Language identification: predict the language whose character model gives a text the lowest cross-entropy.

There is always a best match, even for a text in an unknown language. A tenth of the labelled texts is therefore first
held out to calibrate two things: the confidence implied by the margin over the runner-up, and the rejection threshold.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    create_map,
    expr,
    lit,
    percentile,
)

from spanlens.llm import kneser_ney
from spanlens.llm.batches import Columns, map_batches
from spanlens.llm.corpus import annotate, settle, select_text_rows
from spanlens.llm.kneser_ney import LanguageModels

UNDETERMINED = "und"

_N_FOLDS = 10
# Candidate inverse temperatures for calibrating the scores.
_INVERSE_TEMPERATURE_GRID = 2.0 ** np.arange(-3, 3.1, 0.25)
# The standard error of the cross-entropy of n characters scales with sqrt(1/n + 1/this value): beyond some length,
# variation between texts comes from their topics rather than from sampling noise.
_VARIANCE_FLOOR_CHARS = 500
_STD_ERROR_EXPR = f"sqrt(1 / n_chars + 1 / {_VARIANCE_FLOOR_CHARS})"


@dataclass(frozen=True)
class LanguageIdentifier:
    """The language ``models`` and their calibration parameters.

    ``sharpness`` is the inverse temperature that converts margins to scores. A text is rejected if its cross-entropy
    exceeds its language's mean (``usual_bits``) by more than ``tolerance`` times the standard error for its length.
    """

    models: LanguageModels
    sharpness: float
    usual_bits: tuple[float, ...]
    tolerance: float


def train_identifier(
    labelled_df: DataFrame, order: int = 4, false_rejections: float = 0.005
) -> LanguageIdentifier:
    """Train on the full ``text`` of every row that has a ``lang`` and at least one letter. Duplicate rows all count.

    The models store every n-gram, at 16 bytes each. ``false_rejections`` is the target rejection rate for texts in
    known languages; none of them are rejected if there are too few texts to estimate such a low rate.
    """
    # Assign folds by text hash, so that duplicates of a training text cannot leak into the holdout set.
    texts_df = select_text_rows(
        labelled_df,
        lang="string(lang)",
        fold=f"int(pmod(xxhash64(string(text)), {_N_FOLDS}) > 0)",
    )
    texts_df = texts_df.filter("lang IS NOT NULL")
    counts_df = settle(kneser_ney.count_ngrams(texts_df, order))
    calibration_models, models = (
        kneser_ney.fit(df, order) for df in (counts_df.filter("fold > 0"), counts_df)
    )
    return _calibrate(
        models, calibration_models, texts_df.filter("fold = 0"), false_rejections
    )


def identify_languages(
    documents: DataFrame,
    identifier: LanguageIdentifier,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Predict from each row's text alone the ``closest`` language, its ``score``, ``bits`` per character and ``lang``.

    ``score`` is the probability that ``closest`` is correct, given that the text is in a known language; ties are
    broken by name. ``lang`` is ``closest``, or ``und`` if the text is ``rejected``. Texts that are null or have no
    letters, and all texts if the models are empty, are rejected with ``und`` in both columns, zero score and null bits.
    """
    schema = "lang string, closest string, score double, bits double, rejected boolean"
    return annotate(
        select_text_rows(documents, carry),
        partial(_identify_batch, identifier=identifier),
        schema,
    )


def _calibrate(
    models: LanguageModels,
    calibration_models: LanguageModels,
    holdout_df: DataFrame,
    false_rejections: float,
) -> LanguageIdentifier:
    """Calibrate ``models`` by evaluating ``calibration_models`` on labelled texts held out from their training."""
    known_lang_df = holdout_df.filter(
        col("lang").isin(*calibration_models.languages)
    ).select("lang", "text")
    schema = "lang string, n_chars long, bits double, losses array<double>"
    eval_df = settle(
        map_batches(
            known_lang_df, partial(_evaluate_batch, models=calibration_models), schema
        ).filter("n_chars > 0")
    )

    loss_sums = [F.sum(col("losses")[i]) for i in range(len(_INVERSE_TEMPERATURE_GRID))]
    language_stats = (
        eval_df.groupBy("lang")
        .agg(count("*"), F.round(avg("bits"), 6), array(*loss_sums))
        .collect()
    )
    mean_bits = {language: bits for language, _, bits, _ in language_stats}
    inverse_temperature, tolerance = 1.0, math.inf
    if language_stats:
        # Choose the smallest inverse temperature whose loss is statistically indistinguishable from the minimum.
        losses = np.sum([row[3] for row in language_stats], axis=0)
        inverse_temperature = float(
            _INVERSE_TEMPERATURE_GRID[np.argmax(losses <= losses.min() + 0.5)]
        )
    if sum(row[1] for row in language_stats) * false_rejections >= 1:
        mean_bits_col = create_map(
            *[lit(item) for pair in mean_bits.items() for item in pair]
        )[col("lang")]
        # Rounding limits the exact percentile to counting a few thousand distinct values.
        z_score = F.round((col("bits") - mean_bits_col) / expr(_STD_ERROR_EXPR), 1)
        tolerance = (
            eval_df.agg(percentile(z_score, 1 - false_rejections)).first()[0] + 0.05
        )
    return LanguageIdentifier(
        models,
        inverse_temperature,
        tuple(mean_bits.get(lang, math.inf) for lang in models.languages),
        tolerance,
    )


def _log_scores(
    bits: np.ndarray, n_chars: np.ndarray, inverse_temperature: float
) -> np.ndarray:
    """Return the log-softmax over languages. Logits scale with sqrt(length), like a mean's inverse standard error."""
    logits = -inverse_temperature * np.sqrt(n_chars)[:, None] * bits
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _evaluate_batch(batch: pa.RecordBatch, models: LanguageModels) -> Columns:
    bits, n_chars = models.cross_entropies(batch["text"])
    label_indices = np.arange(len(bits)), [
        models.languages.index(lang) for lang in batch["lang"].to_pylist()
    ]
    # Cap the loss so that a few mislabelled texts cannot make all scores underconfident.
    losses = [
        np.minimum(-_log_scores(bits, n_chars, inverse_temperature)[label_indices], 10)
        for inverse_temperature in _INVERSE_TEMPERATURE_GRID
    ]
    return {
        "lang": batch["lang"],
        "n_chars": n_chars,
        "bits": bits[label_indices],
        "losses": list(np.transpose(losses)),
    }


def _identify_batch(batch: pa.RecordBatch, identifier: LanguageIdentifier) -> Columns:
    bits, n_chars = identifier.models.cross_entropies(batch["text"])
    if not identifier.models.languages:
        bits = np.zeros((len(bits), 1))
        n_chars = np.zeros_like(n_chars)
    is_blank = n_chars == 0
    closest = np.where(is_blank, -1, bits.argmin(axis=1))
    min_bits = bits.min(axis=1)
    labels = np.array([*identifier.models.languages, UNDETERMINED], object)
    mean_bits = np.append(identifier.usual_bits, 0)
    std_error = np.sqrt(1 / np.maximum(n_chars, 1) + 1 / _VARIANCE_FLOOR_CHARS)
    rejected = is_blank | (
        min_bits - mean_bits[closest] > identifier.tolerance * std_error
    )
    scores = np.exp(
        np.minimum(_log_scores(bits, n_chars, identifier.sharpness).max(axis=1), 0)
    )
    return {
        "lang": labels[np.where(rejected, -1, closest)],
        "closest": labels[closest],
        "score": scores * ~is_blank,
        "bits": pa.array(min_bits, mask=is_blank),
        "rejected": rejected,
    }
