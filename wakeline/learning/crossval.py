"""Stratified k-fold cross-validation of a vessel classifier.

Produces each fold's early-stopping decision, the out-of-fold probabilities of
every training vessel and the fold-averaged probabilities of every test
vessel. Boosted fold models are kept in the shared work area, where later runs
over the same inputs find them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.stats import argmax_index
from wakeline.learning import boosting as B
from wakeline.learning.evaluation import ensemble_average
from wakeline.learning.folds import stratified_folds
from wakeline.session import kept_table


@dataclass(frozen=True)
class FoldRun:
    """What early stopping decided for one fold."""
    fold: int
    best_round: int
    rounds_run: int
    best_loss: float
    train_loss: float


@dataclass
class CrossValidation:
    """Fold decisions, scores, and the trees of boosted models (else null)."""
    runs: list[FoldRun]
    oof: DataFrame
    test: DataFrame
    nodes: DataFrame | None


def with_folds(train_inputs: DataFrame, name: str, k: int, seed: int, key: str, label: str) -> DataFrame:
    """The labelled rows with their ``fold``, kept under ``name``."""
    labelled = train_inputs.where(F.col(label).isNotNull())
    return kept_table(train_inputs.sparkSession, name, lambda: labelled.join(
        stratified_folds(labelled, k, seed, key, label).select(key, "fold"), key))


def cross_validate_boosted(train_inputs: DataFrame, test_inputs: DataFrame, columns: Sequence[str],
                           n_classes: int, store: str, k: int = 5, seed: int = 42,
                           settings: B.BoostingSettings = B.BoostingSettings(),
                           key: str = "ship", label: str = "label",
                           left_out: DataFrame | None = None) -> CrossValidation:
    """Cross-validate softmax boosted trees; see ``boosting``.

    ``train_inputs`` holds (key, label, *columns), ``test_inputs``
    (key, *columns). Folds and models are kept under the name ``store``. Rows
    with a key in ``left_out`` have a fold and are scored, but train no model.
    """
    data = with_folds(train_inputs, f"{store}/data", k, seed, key, label)
    fitted = data if left_out is None else data.join(left_out.select(key), key, "left_anti")
    nodes = kept_table(data.sparkSession, f"{store}/nodes",
                       lambda: B.fit_folds(fitted, columns, n_classes, k, settings, key, label))
    trees = nodes.toPandas()  # bounded by folds, rounds, classes and depth
    scorers = [lambda df, own=own: df.withColumn("prob", B.class_probabilities(own, df, columns, n_classes))
               for _, own in trees.groupby("fold")]
    summary = trees.groupby("fold").first()
    runs = [FoldRun(int(fold), int(r.best_round), int(r.rounds_run), float(r.best_loss), float(r.train_loss))
            for fold, r in summary.iterrows()]
    return _scored(data, test_inputs, runs, scorers, n_classes, key, label, nodes)


def mean_probabilities(nodes: DataFrame, inputs: DataFrame, columns: Sequence[str], n_classes: int,
                       key: str = "ship") -> DataFrame:
    """(key, prob, pred_code): the mean class probabilities of saved boosted fold models."""
    parts = [inputs.select(key, B.class_probabilities(own, inputs, columns, n_classes).alias("prob"))
             for _, own in nodes.toPandas().groupby("fold")]
    return ensemble_average(_union(parts), n_classes, key)


def _scored(data: DataFrame, test_inputs: DataFrame, runs: list[FoldRun], scorers: list[Callable],
            n_classes: int, key: str, label: str, nodes: DataFrame | None = None) -> CrossValidation:
    oof_parts, test_parts = [], []
    for run, score in zip(runs, scorers):
        oof_parts.append(score(data.where(F.col("fold") == run.fold))
                         .select(key, "fold", F.col(label).cast("int").alias(label), "prob"))
        test_parts.append(score(test_inputs).select(key, F.lit(run.fold).alias("fold"), "prob"))
    oof = _union(oof_parts).withColumn("pred_code", argmax_index("prob"))
    return CrossValidation(runs, oof, ensemble_average(_union(test_parts), n_classes, key), nodes)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass(frozen=True)
class ForestSettings:
    """A second, natively multiclass learner for the same fold loop."""
    num_trees: int = 200
    max_depth: int = 8
    min_instances_per_node: int = 2
    max_bins: int = 64
    seed: int = 12306
    rows_per_task: int = 500_000

    def tasks(self, rows: int) -> int:
        """How many tasks grow one forest on so many rows."""
        return -(-rows // self.rows_per_task) or 1


def training_medians(train: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Approximate medians of the inputs, 0 where all are missing; they fill
    gaps, since the forest accepts no missing input."""
    medians = train.approxQuantile(list(columns), [0.5], 1e-3)
    return {c: (float(m[0]) if m else 0.0) for c, m in zip(columns, medians)}


def cross_validate_forest(train_inputs: DataFrame, test_inputs: DataFrame, columns: Sequence[str],
                          n_classes: int, store: str, k: int = 30, seed: int = 12306,
                          settings: ForestSettings = ForestSettings(),
                          key: str = "ship", label: str = "label") -> CrossValidation:
    """The same fold loop with a random forest, whose probabilities are multiclass.

    At every depth each task of a forest sends the class counts of all nodes, which
    outweigh the rows by far. So a forest gets a task for every ``rows_per_task``
    rows, and the forests of several folds grow side by side.
    """
    data = with_folds(train_inputs, f"{store}/data", k, seed, key, label)
    tasks = settings.tasks(data.count())
    data = data.coalesce(tasks).cache()

    def prepared(df: DataFrame, fill: dict[str, float]) -> DataFrame:
        cast = df.fillna(fill).withColumns({c: F.col(c).cast("double") for c in columns})
        return VectorAssembler(inputCols=list(columns), outputCol="features").transform(cast)

    def fit(fold: int) -> Callable:
        train = data.where(F.col("fold") != fold)
        fill = training_medians(train, columns)
        learner = RandomForestClassifier(
            labelCol=label, numTrees=settings.num_trees, maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_instances_per_node, maxBins=settings.max_bins, seed=settings.seed)
        model = learner.fit(prepared(train, fill))
        return lambda df: model.transform(prepared(df, fill)).withColumn("prob", vector_to_array("probability"))

    with ThreadPoolExecutor(max(1, min(k, data.sparkSession.sparkContext.defaultParallelism // tasks))) as pool:
        scorers = list(pool.map(fit, range(k)))
    runs = [FoldRun(fold, settings.num_trees, settings.num_trees, float("nan"), float("nan")) for fold in range(k)]
    return _scored(data, test_inputs, runs, scorers, n_classes, key, label)
