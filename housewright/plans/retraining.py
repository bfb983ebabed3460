"""Jobs that look for a better house classifier: tuning trials, and training on published features.

They save what they fit beside the classifier of the training job, which stays
the one that scoring jobs load unless told otherwise.
"""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housewright.functions.draws import DEFAULT_SEED
from housewright.operators import model as M
from housewright.operators.sampling import TEST, TRAIN, VALIDATION, rank_trials, stratified_split
from housewright.plans import roster
from housewright.plans.training import KEY, LABEL, ensure_model, evaluation_metrics, scored_rows, stored_split
from housewright.workspace import dataset_tag, read_written, run_id, work_path

TRIAL_SCHEMA = (
    "trial_id string, max_depth int, max_features double, min_samples_leaf double, min_samples_split double, "
    "smallest_leaf bigint, smallest_split bigint, val_accuracy double, val_f1 double, val_log_loss double, "
    "val_roc_auc double, test_accuracy double, train_rows bigint, encoders_path string, tree_path string"
)


def _trial_root(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, "tree_trials", dataset_tag(data_dir))


def best_trial_root(spark: SparkSession, data_dir: str) -> str:
    """Where the best trial's models are saved, for ``latest_model_entry``."""
    return work_path(spark, "models", f"best_trial_v{M.MODEL_FORMAT}", dataset_tag(data_dir))


def retrained_root(spark: SparkSession, data_dir: str) -> str:
    """Where models trained on published features are saved, for ``latest_model_entry``."""
    return work_path(spark, "models", f"roster_retrained_v{M.MODEL_FORMAT}", dataset_tag(data_dir))


def tune_tree_trials(
    spark: SparkSession, data_dir: str, trials: int = 8, seed: int = DEFAULT_SEED, parallelism: int = 4
) -> DataFrame:
    """Random search over tree depth, feature fraction and the least rows of leaves and split nodes.

    The encoders do not depend on the tree settings, so they are fitted and the
    training rows encoded once; each trial fits only a tree, and up to
    ``parallelism`` trials run as concurrent Spark jobs.  Every trial is scored
    on validation and test.  Returns one row per trial with its parameters,
    metrics and saved parts, and appends it to the trial log.
    """
    rng = random.Random(seed)
    root = f"{_trial_root(spark, data_dir)}/runs/{run_id()}"
    split = stored_split(spark, data_dir)
    spec = M.ModelSpec()
    encoders = M.fit_features(split.where(F.col("split") == TRAIN).drop("split"), spec, KEY)
    encoders.features.write().save(f"{root}/encoders")
    held_out = split.where(F.col("split").isin(VALIDATION, TEST)).select("split", KEY, LABEL, *spec.inputs)
    held_out = encoders.features.transform(held_out).select("split", F.col(LABEL).alias("actual"), "features")
    held_out = held_out.checkpoint(eager=True)
    grid = [
        {
            "max_depth": rng.randint(2, 12),
            "max_features": round(rng.uniform(0.2, 1.0), 6),
            "min_samples_leaf": round(rng.uniform(0.01, 0.15), 6),
            "min_samples_split": round(rng.uniform(0.02, 0.2), 6),
        }
        for _ in range(trials)
    ]

    def run(params: dict) -> dict:
        trial = run_id()
        path = f"{root}/trees/{trial}"
        tree = PipelineModel(stages=M.fit_tree(encoders, spec.with_params(**params)).model.stages[-3:])
        tree.write().save(path)
        nodes = M.tree_nodes(spark, path, encoders.labels)
        smallest = nodes.agg(
            F.min(F.when(F.col("leaf"), F.col("train_rows"))).alias("smallest_leaf"),
            F.min(F.when(~F.col("leaf"), F.col("train_rows"))).alias("smallest_split"),
        ).first()
        scored = scored_rows(tree, encoders.labels, held_out, ["split", "actual"])
        metrics = {(r["split"], r["metric"]): r["value"] for r in evaluation_metrics(scored).collect()}
        return {
            "trial_id": trial, **params, **smallest.asDict(),
            "val_accuracy": metrics.get((VALIDATION, "accuracy")),
            "val_f1": metrics.get((VALIDATION, "f1_weighted")),
            "val_log_loss": metrics.get((VALIDATION, "log_loss")),
            "val_roc_auc": metrics.get((VALIDATION, "roc_auc_ovo_weighted")),
            "test_accuracy": metrics.get((TEST, "accuracy")),
            "train_rows": encoders.rows, "encoders_path": f"{root}/encoders", "tree_path": path,
        }

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = spark.createDataFrame(list(pool.map(run, grid)), TRIAL_SCHEMA)
    results.write.mode("append").parquet(f"{_trial_root(spark, data_dir)}/log")
    return results


def save_best_trial_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all logged trials by validation accuracy and save the best one's model, encoders included.

    Runs the tuning trials first if none are logged.  Equal accuracies share a
    rank; of several best trials the earliest is saved.
    """
    log = read_written(spark, f"{_trial_root(spark, data_dir)}/log")
    if log is None:
        log = tune_tree_trials(spark, data_dir)
    ranked = rank_trials(log, status=None)
    best = ranked.where("rank = 1").orderBy("trial_id").first()
    if best is not None:
        parts = [PipelineModel.load(best[part]) for part in ("encoders_path", "tree_path")]
        model = PipelineModel(stages=[stage for part in parts for stage in part.stages])
        fitted = M.FittedModel(model, model.stages[-1].getLabels(), M.feature_size(model), best["train_rows"])
        M.save_model(spark, fitted, best_trial_root(spark, data_dir), run_id())
    return ranked.select(
        "trial_id", "max_depth", "min_samples_leaf", "min_samples_split", "smallest_leaf", "smallest_split",
        "val_accuracy", "test_accuracy", "rank", (F.col("trial_id") == F.lit(best and best["trial_id"])).alias("best"),
    )


def retrain_from_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new classifier on the published roster features and compare it with the saved one.

    Both predict the characters of the test split, which the new model has not
    seen; the saved one was trained on other rows altogether.
    """
    table = roster.published_feature_table(spark, data_dir, "full")
    split = stratified_split(table, "House", "Name_r").checkpoint(eager=True)
    fitted = M.fit_house_model(split.where(F.col("split") == TRAIN).drop("split"), M.ModelSpec(label="House"), "Name_r")
    M.save_model(spark, fitted, retrained_root(spark, data_dir), run_id())
    saved, _, _ = ensure_model(spark, data_dir)
    test = split.where(F.col("split") == TEST)
    inputs = ["Name_r", "House", *M.ModelSpec().inputs]
    test = saved.transform(test).select(*inputs, F.col(M.PREDICTION_COL).alias("house_saved"))
    return fitted.model.transform(test).select("Name_r", "House", "house_saved", F.col(M.PREDICTION_COL).alias("house_retrained"))
