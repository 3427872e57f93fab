"""Classify vessels' fishing methods from their tracks.

The whole pipeline: landed points -> clean reports -> vessel feature table
-> class codes -> stratified folds -> per-fold boosted trees with early
stopping -> out-of-fold scores and macro-F1 -> fold-averaged test
probabilities -> class names -> submission CSV, plus split-count feature
importance.

Run it as a job::

    python -m wakeline.plans.classify --input ROOT --output OUT [--features geo|planar|embedding]

``ROOT`` holds ``train_points`` and ``test_points`` Parquet tables. ``OUT``
receives ``submission/`` (``ship,class name`` lines, no header),
``metrics.json`` (per-fold and out-of-fold macro-F1, early-stopping rounds,
class shares of the predictions) and, for the planar set, ``importance/``.
"""

from __future__ import annotations

import argparse
import hashlib
import json
import threading
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions import stats
from wakeline.learning import boosting, crossval, embedding, label_checks
from wakeline.learning.crossval import CrossValidation, ForestSettings, cross_validate_boosted, cross_validate_forest
from wakeline.learning.evaluation import confusion_counts, macro_f1
from wakeline.learning.embedding import track_embeddings
from wakeline.learning.importance import rank_importance, split_counts
from wakeline.operators import aggregates, cleaning, features, labels, ordering, quantiles, steps
from wakeline.plans.jobs import input_fingerprint, track_reports
from wakeline.session import code_key, kept_table
from wakeline.sources import tables as T
from wakeline.sources.sinks import write_predictions


@dataclass(frozen=True)
class FeatureSet:
    name: str
    build: Callable[[DataFrame], DataFrame]
    inputs: Sequence[str]
    settings: boosting.BoostingSettings


# The two feature sets with their boosting budgets: rate 0.03 with at most
# 2000 rounds and patience 200 (degrees), at most 1000 and patience 100 (metres).
GEO = FeatureSet("geo", features.features_geo, tuple(features.GEO_MODEL_INPUTS),
                 boosting.BoostingSettings(step_size=0.03, max_rounds=2000, patience=200))
PLANAR = FeatureSet("planar", features.features_planar, tuple(features.PLANAR_MODEL_INPUTS),
                    boosting.BoostingSettings(step_size=0.03, max_rounds=1000, patience=100))

VECTOR_SIZE = 16


def features_with_vectors(reports: DataFrame) -> DataFrame:
    """The degree-based vessel table with each track's embedding, one column for each number."""
    vectors = track_embeddings(reports, vector_size=VECTOR_SIZE)
    return features.features_geo(reports).join(vectors, "ship", "left").select(
        "*", *[F.col("embedding")[i].alias(f"track_{i}") for i in range(VECTOR_SIZE)]).drop("embedding")


EMBEDDING = FeatureSet("embedding", features_with_vectors,
                       (*features.GEO_MODEL_INPUTS, *[f"track_{i}" for i in range(VECTOR_SIZE)]), GEO.settings)
FEATURE_SETS = {"geo": GEO, "planar": PLANAR, "embedding": EMBEDDING}


@dataclass
class Classification:
    feature_set: FeatureSet
    classes: DataFrame          # type, label, first_ship, vessels
    n_classes: int
    cv: CrossValidation
    train_inputs: DataFrame
    test_inputs: DataFrame
    store: str                  # name of the kept tables

    def predictions(self) -> DataFrame:
        """(ship, pred): the class name of each test vessel's largest mean probability."""
        return (labels.decode_labels(self.cv.test.select("ship", "pred_code"), self.classes)
                .select("ship", "pred"))

    def fold_scores(self) -> DataFrame:
        return macro_f1(self.cv.oof)

    def confusion(self) -> DataFrame:
        return confusion_counts(self.cv.oof, self.n_classes)

    def early_stopping(self) -> DataFrame:
        spark = self.classes.sparkSession
        rows = [(r.fold, r.best_round, r.rounds_run, float(r.best_loss), float(r.train_loss))
                for r in self.cv.runs]
        return spark.createDataFrame(
            rows, "fold int, best_round int, rounds_run int, best_loss double, train_loss double")

    def importance(self) -> DataFrame:
        return split_counts(self.cv.nodes, self.feature_set.inputs)

    def models_summary(self) -> DataFrame:
        """One row for each fold and class: how many trees and nodes it has."""
        return (self.cv.nodes.groupBy("fold", "label")
                .agg(F.max("round").alias("trees"), F.count("*").cast("int").alias("nodes"))
                .join(self.classes.select("label", "type"), "label", "left")
                .select("fold", "label", "type", "trees", "nodes"))


_RUNS: dict[str, Classification] = {}
_LOCK = threading.Lock()


def _fingerprint(spark: SparkSession, root: str, extra: dict) -> str:
    """Identity of the inputs (file paths, sizes, modification times) and settings."""
    code = code_key(aggregates, boosting, cleaning, crossval, embedding, features, labels, ordering, quantiles, stats, steps)
    text = json.dumps({"files": input_fingerprint(spark, root), "code": code, **extra},
                      sort_keys=True, default=str)
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def model_inputs(spark: SparkSession, root: str, fs: FeatureSet, store: str
                 ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(train inputs with label, test inputs, class dictionary), kept under ``store``."""
    features_table = kept_table(spark, f"{store}/features", lambda: fs.build(track_reports(spark, root)))
    first = labels.vessel_first_point(track_reports(spark, root, T.TRAIN))
    classes = kept_table(spark, f"{store}/classes", lambda: labels.encode_labels(labels.vessel_labels(first)))
    train = kept_table(spark, f"{store}/train_inputs", lambda: labels.label_vessels(
        features_table.join(first.select("ship"), "ship", "left_semi"), classes).select(
        "ship", F.col("label").cast("int").alias("label"), *fs.inputs))
    test = features_table.join(train.select("ship"), "ship", "left_anti").select("ship", *fs.inputs)
    return train, test, classes


def classify(spark: SparkSession, root: str, fs: FeatureSet = GEO, k: int = 5, seed: int = 42,
             learner: str = "boosted") -> Classification:
    """Train (or load) the fold models of ``fs`` over ``root`` and score everything."""
    settings = fs.settings if learner == "boosted" else ForestSettings(seed=seed)
    key = _fingerprint(spark, root, {"fs": fs.name, "inputs": list(fs.inputs), "k": k, "seed": seed,
                                     "learner": learner, "settings": asdict(settings)})
    with _LOCK:
        if key in _RUNS:
            return _RUNS[key]
        store = f"models-{fs.name}-{learner}-{key}"
        train_inputs, test_inputs, classes = model_inputs(spark, root, fs, store)
        n_classes = classes.count()
        if learner == "boosted":
            cv = cross_validate_boosted(train_inputs, test_inputs, fs.inputs, n_classes, store, k, seed, settings)
        else:
            cv = cross_validate_forest(train_inputs, test_inputs, fs.inputs, n_classes, store, k, seed, settings)
        run = Classification(fs, classes, n_classes, cv, train_inputs, test_inputs, store)
        _RUNS[key] = run
        return run


def report(run: Classification) -> dict:
    """Per-fold and out-of-fold macro-F1, early stopping and prediction class shares."""
    scores = {("all" if r.fold is None else int(r.fold)): (int(r.n), float(r.macro_f1))
              for r in run.fold_scores().collect()}
    shares = labels.class_share(run.predictions(), col="pred").collect()
    return {
        "feature_set": run.feature_set.name,
        "macro_f1": {str(k): v[1] for k, v in scores.items()},
        "vessels": {str(k): v[0] for k, v in scores.items()},
        "early_stopping": [asdict(r) for r in run.cv.runs],
        "prediction_shares": {r.pred: float(r.share) for r in shares},
    }


def run_job(spark: SparkSession, root: str, out: str, fs: FeatureSet) -> dict:
    """The full job: classify, write the submission, metrics and importance."""
    run = classify(spark, root, fs)
    write_predictions(run.predictions(), f"{out.rstrip('/')}/submission")
    if fs is PLANAR:
        rank_importance(run.importance()).write.mode("overwrite").parquet(f"{out.rstrip('/')}/importance")
    metrics = report(run)
    spark.createDataFrame([(json.dumps(metrics, ensure_ascii=False),)], "v string").coalesce(1) \
        .write.mode("overwrite").text(f"{out.rstrip('/')}/metrics.json")
    return metrics


def main(argv: Sequence[str] | None = None) -> None:
    from wakeline.session import build_session
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("--input", required=True, help="folder with train_points and test_points")
    parser.add_argument("--output", required=True, help="folder for submission, metrics, importance")
    parser.add_argument("--features", choices=sorted(FEATURE_SETS), default="geo")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared work folder, used when spark.checkpoint.dir is not set")
    args = parser.parse_args(argv)
    spark = build_session(args.master, "wakeline-classify")
    if args.checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    metrics = run_job(spark, args.input, args.output, FEATURE_SETS[args.features])
    print(json.dumps(metrics, ensure_ascii=False, indent=2))


# -- table-level jobs ---------------------------------------------------------

def _submission_path(spark: SparkSession, name: str) -> str:
    from wakeline.session import new_work_path
    return new_work_path(spark, name)


def classify_tracks_geo(spark: SparkSession, root: str) -> DataFrame:
    """Predicted class of every test vessel from degree-based features.

    Writes the submission, metrics and returns (ship, pred).
    """
    run_job(spark, root, _submission_path(spark, "classify-geo"), GEO)
    return classify(spark, root, GEO).predictions()


def classify_tracks_planar(spark: SparkSession, root: str) -> DataFrame:
    """Predicted class of every test vessel from metre-based features, with importance."""
    run_job(spark, root, _submission_path(spark, "classify-planar"), PLANAR)
    return classify(spark, root, PLANAR).predictions()


def stratified_folds(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Fold of every labelled training vessel."""
    from wakeline.learning.folds import stratified_folds as folds_of
    first = labels.vessel_first_point(track_reports(spark, root, T.TRAIN))
    vessel_labels = labels.vessel_labels(first)
    coded = labels.label_vessels(vessel_labels, labels.encode_labels(vessel_labels))
    return folds_of(coded.withColumn("label", F.col("label").cast("int")), k, seed)


def train_boosted(spark: SparkSession, root: str) -> DataFrame:
    """The fitted fold models (degree-based): trees and nodes of each class."""
    return classify(spark, root, GEO).models_summary()


def early_stopping(spark: SparkSession, root: str) -> DataFrame:
    """Per fold: best round, rounds run, validation and training loss at the best round."""
    return classify(spark, root, GEO).early_stopping()


def oof_predict(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold class probabilities of every labelled training vessel."""
    return classify(spark, root, GEO).cv.oof.select("ship", "fold", "label", "prob", "pred_code")


def oof_macro_f1(spark: SparkSession, root: str) -> DataFrame:
    """Per-fold and overall macro-F1 of the out-of-fold predictions."""
    return classify(spark, root, GEO).fold_scores()


def oof_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Training vessels by true and out-of-fold predicted class."""
    return classify(spark, root, GEO).confusion()


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Split counts per fold and input of the metre-based fold models."""
    return classify(spark, root, PLANAR).importance()


def rank_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Split counts averaged over folds and ranked."""
    return rank_importance(classify(spark, root, PLANAR).importance())


def cv_other_learner(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold probabilities of a random forest over 30 stratified folds, seed 12306."""
    run = classify(spark, root, GEO, k=30, seed=12306, learner="forest")
    return run.cv.oof.select("ship", "fold", "label", "prob", "pred_code")


def cv_other_learner_test(spark: SparkSession, root: str) -> DataFrame:
    """Test probabilities of the random forest, averaged over its 30 fold models."""
    return classify(spark, root, GEO, k=30, seed=12306, learner="forest").cv.test


def classify_tracks_embedding(spark: SparkSession, root: str) -> DataFrame:
    """Class of every vessel from degree-based features and its track's embedding.

    Labelled vessels are scored by the fold model that never saw them, the
    others by all models. Writes the submission and metrics too.
    """
    run_job(spark, root, _submission_path(spark, "classify-embedding"), EMBEDDING)
    run = classify(spark, root, EMBEDDING)
    scored = run.cv.oof.select("ship", "fold", "pred_code").unionByName(
        run.cv.test.select("ship", F.lit(None).cast("int").alias("fold"), "pred_code"))
    first = labels.vessel_first_point(track_reports(spark, root)).select("ship", "type")
    return labels.decode_labels(scored, run.classes).join(first, "ship").select("ship", "type", "fold", "pred")


def prune_model_inputs(spark: SparkSession, root: str, keep: int = 34) -> DataFrame:
    """Macro-F1 with all metre-based inputs and with the ``keep`` that trees split on most.

    Writes the ranking of all inputs and the scores of every fold as tables.
    """
    run = classify(spark, root, PLANAR)
    out = _submission_path(spark, "pruned-inputs")
    rank_importance(run.importance()).write.parquet(f"{out}/ranking")
    ranked = [r.name for r in spark.read.parquet(f"{out}/ranking").orderBy("rank").collect()]  # one row for each input
    kept = ranked[:keep]
    again = cross_validate_boosted(run.train_inputs.select("ship", "label", *kept), run.test_inputs.select("ship", *kept),
                                   kept, run.n_classes, f"{run.store}/kept-{keep}", settings=PLANAR.settings)
    scores = run.fold_scores().withColumn("input_set", F.lit("all")).unionByName(
        macro_f1(again.oof).withColumn("input_set", F.lit("kept")))
    scores.write.parquet(f"{out}/scores")
    sets = spark.createDataFrame([("all", len(ranked), ranked), ("kept", len(kept), kept)],
                                 "input_set string, n_inputs int, inputs array<string>")
    overall = spark.read.parquet(f"{out}/scores").where("fold IS NULL").select("input_set", "macro_f1")
    return sets.join(overall, "input_set")


def suspect_labels(spark: SparkSession, root: str) -> DataFrame:
    """Training vessels whose fishing method is probably another than their label says.

    Trains the degree-based fold models again without them, on the same folds, and
    writes the macro-F1 over all labelled vessels before and after as a table.
    """
    run = classify(spark, root, GEO)
    store = f"{run.store}/suspects-{code_key(label_checks)}"
    found = kept_table(spark, f"{store}/found", lambda: label_checks.suspects(run.cv.oof, run.n_classes))
    again = cross_validate_boosted(run.train_inputs, run.test_inputs, run.feature_set.inputs, run.n_classes, store,
                                   settings=run.feature_set.settings, left_out=found)
    run.fold_scores().withColumn("trained_on", F.lit("all")).unionByName(
        macro_f1(again.oof).withColumn("trained_on", F.lit("unsuspected"))).write.parquet(
        _submission_path(spark, "suspect-label-scores"))
    names = run.classes.select("label", "type")
    return (found.join(names, "label").join(names.toDF("likely", "likely_type"), "likely")
            .select("ship", "type", F.col("likely_type").alias("likely"), "prob_type", "prob_likely", "bar"))


if __name__ == "__main__":
    main()
