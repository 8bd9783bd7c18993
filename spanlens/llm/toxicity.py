"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

Word lists cover common abusive terms, and a lexicon learned from the labels adds corpus-specific ones. Training each
stage on the previous stage's in-sample output would cause target leakage, so the examples are split into folds: each
text's features use a lexicon learned from the other folds, and the calibration is fitted on out-of-fold predictions.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, desc, expr, lit, xxhash64

from spanlens.cluster import run_in_parallel
from spanlens.filesystem import HadoopFolder
from spanlens.functions.sql import columns
from spanlens.llm.batches import Batches, Columns, map_partitions, split_batches_by_size
from spanlens.llm.corpus import (
    annotate,
    settle,
    select_text_rows,
    unnest_carried_columns,
)
from spanlens.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    WordIndex,
    WordLists,
    extract_features,
)
from spanlens.operators.joins import union_all
from spanlens.operators.ordered import top_per_group

N_FOLDS = 4

# Minimum likelihood-ratio statistic for a term to be included in the lexicon (p of about 0.001).
MIN_TERM_SIGNIFICANCE = 10.83

# Examples per GBT training task. The task count is kept low because each task shuffles its histograms per tree level.
_EXAMPLES_PER_TASK = 10_000

# Weight of the uncalibrated probability in the final score. It breaks ties where the calibration curve is flat.
_VOTE_RESOLUTION = 0.001

_FEATURE_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)
_VALID_TEXT = "binary(make_valid_utf8(string(text)))"
_METADATA_FILE = "scorer.json"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Up to ``most_examples`` labelled ids are sampled by hash to learn a lexicon of up to
    ``most_terms`` terms and, per fold, ``n_trees`` trees of ``depth`` levels. These limits bound the broadcast size.
    """

    most_examples: int = 50_000
    most_terms: int = 5_000
    n_trees: int = 20
    depth: int = 3
    learning_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityScorer:
    """A trained scorer. ``trees`` holds one GBT model per fold, and ``calibration`` calibrates their mean probability.

    Unless the training data contains both classes, neither is fitted and every text is scored as ``base_rate``.
    """

    lists: WordLists
    lexicon: Lexicon
    base_rate: float
    trees: tuple[GBTClassificationModel, ...] = ()
    calibration: IsotonicRegressionModel | None = None


def train(
    documents_df: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    lists: WordLists = WordLists(),
) -> ToxicityScorer:
    """Train a scorer on the full text of the documents whose ``doc_id`` has a ``toxic`` label (0 or 1) in ``labels``.

    Null ids and null labels are ignored. Identical texts are deduplicated into one example, which is toxic if any of
    them is labelled toxic.
    """
    examples_df = _select_examples(documents_df, labels, training)
    class_counts = np.zeros((N_FOLDS, 2), np.int64)
    for fold, label, count in examples_df.groupBy("fold", "label").count().collect():
        class_counts[fold, label] = count
    n_clean, n_toxic = class_counts.sum(axis=0).tolist()
    if not n_clean or not n_toxic:
        return ToxicityScorer(lists, Lexicon(), float(n_toxic > 0))

    lexicons = _learn_lexicons(examples_df, class_counts, training.most_terms)
    featurise_fn = partial(_featurise_examples, lists=lists, lexicons=lexicons)
    features_df = settle(
        map_partitions(
            examples_df,
            featurise_fn,
            f"text_hash long, fold int, label int, {_FEATURE_SCHEMA}",
        )
    )
    train_df = _with_feature_vector(
        features_df.coalesce((n_clean + n_toxic) // _EXAMPLES_PER_TASK + 1)
    )

    folds = np.flatnonzero(class_counts.sum(axis=1)).tolist()
    # If only one fold has examples, holding it out would leave no training data.
    train_splits = (
        [train_df.filter(f"fold != {fold}") for fold in folds]
        if len(folds) > 1
        else [train_df]
    )
    models = run_in_parallel(
        train_df.sparkSession,
        [partial(_fit_gbt, split_df, training) for split_df in train_splits],
    )
    out_of_fold_df = union_all(
        *[
            _with_mean_probability(train_df.filter(f"fold = {fold}"), [model])
            for fold, model in zip(folds, models)
        ]
    )
    calibration = IsotonicRegression(featuresCol="vote", predictionCol="score").fit(
        out_of_fold_df.select("vote", "label")
    )
    return ToxicityScorer(
        lists,
        lexicons[N_FOLDS],
        n_toxic / (n_clean + n_toxic),
        tuple(models),
        calibration,
    )


def score(
    documents_df: DataFrame,
    scorer: ToxicityScorer,
    carry_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's toxicity probability as ``score``, along with its ``FEATURES``, using only its full text.

    A null or empty text is scored normally, with all-zero features. Duplicate rows get the same score. No shuffle is
    required.
    """
    featurise_fn = partial(_featurise_batch, lists=scorer.lists, lexicon=scorer.lexicon)
    features_df = annotate(
        select_text_rows(documents_df, carry_columns, text=_VALID_TEXT),
        featurise_fn,
        _FEATURE_SCHEMA,
        wrapped=True,
    )
    if scorer.calibration is None:
        scored_df = features_df.withColumn("score", lit(scorer.base_rate))
    else:
        calibrated_df = scorer.calibration.transform(
            _with_mean_probability(_with_feature_vector(features_df), scorer.trees)
        )
        scored_df = calibrated_df.withColumn(
            "score", expr(f"score + {_VOTE_RESOLUTION} * (vote - score)")
        )
    return unnest_carried_columns(scored_df, ("score", *FEATURES))


def write(spark: SparkSession, scorer: ToxicityScorer, folder: str) -> None:
    """Save a scorer to a new ``folder``. The metadata is written last, so ``read`` cannot load a partial write."""
    if (output_dir := HadoopFolder(spark, folder)).has(_METADATA_FILE):
        raise FileExistsError(f"{folder} already holds a scorer")
    for index, model in enumerate(scorer.trees):
        model.save(f"{folder}/trees-{index}")
    if scorer.calibration is not None:
        scorer.calibration.save(f"{folder}/calibration")
    metadata = {
        "lists": asdict(scorer.lists),
        "lexicon": asdict(scorer.lexicon),
        "base_rate": scorer.base_rate,
    }
    output_dir.publish(
        _METADATA_FILE, json.dumps(metadata | {"n_folds": len(scorer.trees)}).encode()
    )


def read(spark: SparkSession, folder: str) -> ToxicityScorer:
    """Load a saved scorer from ``folder``, so that documents added to a corpus later get comparable scores."""
    metadata = json.loads(HadoopFolder(spark, folder).read_text(_METADATA_FILE))
    lists, lexicon = (
        {name: tuple(values) for name, values in metadata[key].items()}
        for key in ("lists", "lexicon")
    )
    models = tuple(
        GBTClassificationModel.load(f"{folder}/trees-{index}")
        for index in range(metadata["n_folds"])
    )
    calibration = (
        IsotonicRegressionModel.load(f"{folder}/calibration") if models else None
    )
    return ToxicityScorer(
        WordLists(**lists),
        Lexicon(**lexicon),
        metadata["base_rate"],
        models,
        calibration,
    )


def _select_examples(
    documents_df: DataFrame, labels: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Return deduplicated labelled texts with their ``label`` and ``fold``. Only the sampled texts are shuffled."""
    valid_labels_df = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(int(toxic) > 0) AS label"
    ).dropna()
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(*columns(label="max(label)"))
    sampled_df = doc_labels_df.orderBy(xxhash64(lit(training.seed), "doc_id")).limit(
        training.most_examples
    )
    labelled_df = select_text_rows(documents_df, text=_VALID_TEXT).join(
        broadcast(sampled_df), "doc_id"
    )
    deduplicated_df = top_per_group(labelled_df, ["text_hash"], [desc("label")], 1)
    return settle(
        deduplicated_df.select(
            "text_hash",
            "text",
            "label",
            *columns(fold=f"int(pmod(text_hash, {N_FOLDS}))"),
        )
    )


def _learn_lexicons(
    examples_df: DataFrame, class_counts: np.ndarray, max_terms: int
) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon learned from all folds.

    A term's weight is the smoothed ratio ``(P(toxic | term) - base_rate) / (1 - base_rate)``.
    """
    term_counts_df = map_partitions(
        examples_df, _count_terms, "term string, fold int, label int, n long"
    ).filter("term != ''")
    out_of_fold_counts = [
        *(class_counts.sum(axis=0) - class_counts),
        class_counts.sum(axis=0),
    ]
    fold_exprs = [
        f"""struct({fold} AS fold, {n_toxic}D AS n_toxic, {n_clean}D AS n_clean,
            sum(if(fold != {fold}, n * label, 0)) AS toxic, sum(if(fold != {fold}, n * (1 - label), 0)) AS clean)"""
        for fold, (n_clean, n_toxic) in enumerate(out_of_fold_counts)
    ]
    contingency_df = term_counts_df.groupBy("term").agg(
        expr(f"inline(array({', '.join(fold_exprs)}))")
    )

    def log_likelihood_sql(toxic: str, clean: str) -> str:
        return " + ".join(
            f"({n}) * ln(greatest({n}, 1) / greatest({toxic} + {clean}, 1))"
            for n in (toxic, clean)
        )

    alt_log_likelihood = f"{log_likelihood_sql('toxic', 'clean')} + {log_likelihood_sql('n_toxic - toxic', 'n_clean - clean')}"
    weighted_df = contingency_df.filter("toxic * n_clean > clean * n_toxic").select(
        "fold",
        "term",
        *columns(
            evidence=f"2 * ({alt_log_likelihood} - ({log_likelihood_sql('n_toxic', 'n_clean')}))"
        ),
        *columns(
            weight="(toxic * n_clean - clean * n_toxic) / n_clean / (toxic + clean + 1)"
        ),
    )
    significant_df = settle(
        weighted_df.filter(f"evidence >= {MIN_TERM_SIGNIFICANCE}").hint("rebalance")
    )
    ranked_dfs = [
        significant_df.filter(f"fold = {fold}").orderBy(desc("evidence"), "term")
        for fold in range(N_FOLDS + 1)
    ]
    return [
        Lexicon(*zip(*terms_df.select("term", "weight").take(max_terms)))
        for terms_df in ranked_dfs
    ]


def _fit_gbt(rows: DataFrame, training: TrainingConfig) -> GBTClassificationModel:
    params = {
        "maxIter": training.n_trees,
        "maxDepth": training.depth,
        "stepSize": training.learning_rate,
    }
    return GBTClassifier(
        **params, maxBins=128, checkpointInterval=-1, seed=training.seed
    ).fit(rows)


def _with_feature_vector(rows: DataFrame) -> DataFrame:
    return rows.withColumn("features", array_to_vector(array(*FEATURES)))


def _with_mean_probability(
    rows: DataFrame, models: Sequence[GBTClassificationModel]
) -> DataFrame:
    """Add the models' mean predicted probability as ``vote``, rounded to bound the number of calibration steps."""
    rows = rows.withColumn("vote", lit(0.0))
    for model in models:
        mean_probability = col("vote") + vector_to_array(col("probability"))[1] / len(
            models
        )
        rows = (
            model.transform(rows)
            .withColumn("vote", mean_probability)
            .select(*rows.columns)
        )
    return rows.withColumn("vote", F.round("vote", 3))


def _split_by_fold_and_label(
    batches: Batches,
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Yield small batches of examples grouped by fold and label."""
    for batch in batches:
        for fold, label in np.ndindex(N_FOLDS, 2):
            group = batch.filter(
                pc.and_(pc.equal(batch["fold"], fold), pc.equal(batch["label"], label))
            )
            yield from (
                (fold, label, sub_batch) for sub_batch in split_batches_by_size([group])
            )


def _count_terms(batches: Batches) -> Iterator[Columns]:
    for fold, label, batch in _split_by_fold_and_label(batches):
        for terms, counts in WordIndex.of(batch["text"]).spread():
            yield {
                "term": terms,
                "fold": np.full(len(terms), fold),
                "label": np.full(len(terms), label),
                "n": counts,
            }


def _featurise_examples(
    batches: Batches, lists: WordLists, lexicons: Sequence[Lexicon]
) -> Iterator[Columns]:
    for fold, _, batch in _split_by_fold_and_label(batches):
        yield {
            name: batch[name] for name in ("text_hash", "fold", "label")
        } | _featurise_batch(batch, lists, lexicons[fold])


def _featurise_batch(
    batch: pa.RecordBatch, lists: WordLists, lexicon: Lexicon
) -> dict[str, np.ndarray]:
    return extract_features(batch["text"], lists, lexicon)
