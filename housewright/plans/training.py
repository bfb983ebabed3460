"""Jobs over the training snapshot: samples, splits, encodings, the classifier,
its evaluation and its explanation.

The classifier is fitted on the training split only and saved under the
shared work folder; scoring and explanation jobs load the latest saved run
for their data and train one first if there is none.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housewright.functions.draws import DEFAULT_SEED
from housewright.operators import encode as E
from housewright.operators import evaluate as V
from housewright.operators import model as M
from housewright.operators.explain import feature_importance as importance_op
from housewright.operators.explain import shapley_values
from housewright.operators.features import features_for_scoring
from housewright.operators.sampling import TEST, TRAIN, VALIDATION, sample_n, stratified_split
from housewright.operators.sampling import rank_trials as rank_trials_op
from housewright.sources.tables import ROSTER, TRAINING_SNAPSHOT, TRIAL_RUNS, read_table
from housewright.workspace import checkpoint_root, dataset_tag, run_id, work_path

KEY = "row_id"
LABEL = "house"
ONE_HOT_COLUMNS = ["loyalty_0", "loyalty_1", "loyalty_2", "loyalty_3", "skills_1", "skills_2"]
TEXT_COLUMN = "skills_0"
MODEL_INPUTS = ["skills_0", "skills_1", "skills_2", "loyalty_0", "loyalty_1", "loyalty_2", "loyalty_3"]
BACKGROUND_ROWS = 100


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRAINING_SNAPSHOT)


def snapshot_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot with its ``split`` column (seeded, stratified by house)."""
    return stratified_split(snapshot(spark, data_dir), LABEL, KEY, seed=DEFAULT_SEED)


def stored_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split snapshot checkpointed once, for jobs that read it several times.

    The checkpoint lands in the shared checkpoint folder, so later stages read
    stored rows instead of ranking the snapshot again, and lineage stays short.
    """
    checkpoint_root(spark)
    return snapshot_split(spark, data_dir).checkpoint(eager=True)


def train_rows(spark: SparkSession, data_dir: str, split: DataFrame | None = None) -> DataFrame:
    split = snapshot_split(spark, data_dir) if split is None else split
    return split.where(F.col("split") == TRAIN).drop("split")


# ------------------------------------------------------------------ samples


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hundred snapshot rows drawn by seeded md5 keys, the same on any partitioning."""
    return sample_n(snapshot(spark, data_dir), 100, KEY, DEFAULT_SEED)


def stratified_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot row's split: 60/20/20 within each house."""
    return snapshot_split(spark, data_dir).select(KEY, LABEL, "split")


def rank_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    trials = read_table(spark, data_dir, TRIAL_RUNS)
    return rank_trials_op(trials).select("run_id", "estimator", "val_accuracy", "rank")


# ---------------------------------------------------------------- encodings


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator positions of six categorical slots, categories learned on train rows."""
    cats = E.one_hot_categories(train_rows(spark, data_dir), ONE_HOT_COLUMNS)
    return E.one_hot_long(snapshot(spark, data_dir), KEY, ONE_HOT_COLUMNS, cats).select(
        KEY, "column", "value", "index"
    )


def word_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word unigrams and bigrams of the first skill slot, counted per row."""
    return E.ngram_counts(snapshot(spark, data_dir), KEY, TEXT_COLUMN)


def text_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capped n-gram vocabulary of the training rows with document frequencies and idf."""
    return E.fit_vocabulary(train_rows(spark, data_dir), KEY, TEXT_COLUMN, E.MAX_TERMS)


def _vocabulary_rows(spark: SparkSession, data_dir: str, split: DataFrame | None = None) -> list:
    train = train_rows(spark, data_dir, split)
    return E.fit_vocabulary(train, KEY, TEXT_COLUMN, E.MAX_TERMS).orderBy("index").collect()


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length TF-IDF weights of every row's first-skill n-grams over the training vocabulary."""
    return E.tfidf_long(snapshot(spark, data_dir), KEY, TEXT_COLUMN, _vocabulary_rows(spark, data_dir))


def _assembled(spark: SparkSession, data_dir: str, train_only: bool = False) -> tuple[DataFrame, int, int]:
    """Encoded rows with the width of a vector and the number of training rows."""
    split = stored_split(spark, data_dir)
    train = train_rows(spark, data_dir, split)
    cats = E.one_hot_categories(train, ONE_HOT_COLUMNS)
    width = cats.count()
    vocab = _vocabulary_rows(spark, data_dir, split)
    rows = train if train_only else split.drop("split")
    one_hot = E.one_hot_long(rows, KEY, ONE_HOT_COLUMNS, cats)
    tfidf = E.tfidf_long(rows, KEY, TEXT_COLUMN, vocab)
    return E.assemble_long(one_hot, tfidf, KEY, width, len(vocab)), width + len(vocab), train.count()


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator block then TF-IDF block as one sparse vector per row, in long form."""
    return _assembled(spark, data_dir)[0]


def _standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    assembled, size, m = _assembled(spark, data_dir, train_only=True)
    return E.standardize_stats(assembled, KEY, m, size)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-position mean and population deviation of the training vectors."""
    return _standardize(spark, data_dir)


# --------------------------------------------------------------- the model


def model_root(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, "models", f"house_classifier_v{M.MODEL_FORMAT}", dataset_tag(data_dir))


def train_and_save(spark: SparkSession, data_dir: str, spec: M.ModelSpec = M.ModelSpec()) -> tuple:
    """Fit on the training split, save the model and the split, return (fitted, path, run).

    The split is written first and read back, so every fitting pass scans a
    stored table instead of recomputing the ranking.
    """
    run = run_id()
    root = model_root(spark, data_dir)
    split_path = f"{root}/runs/{run}/splits"
    snapshot_split(spark, data_dir).write.parquet(split_path)
    split = spark.read.parquet(split_path)
    train = split.where(F.col("split") == TRAIN).drop("split")
    fitted = M.fit_house_model(train, spec, KEY)
    path = M.save_model(spark, fitted, root, run)
    return fitted, path, run


def saved_model(spark: SparkSession, data_dir: str) -> tuple[list[str], str]:
    """Labels and path of the latest saved classifier for this data, trained and saved first if none exists."""
    entry = M.latest_model_entry(spark, model_root(spark, data_dir))
    if entry is None:
        train_and_save(spark, data_dir)
        entry = M.latest_model_entry(spark, model_root(spark, data_dir))
    return list(entry["labels"]), entry["model_path"]


def ensure_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, list[str], str]:
    """The latest saved classifier for this data, loaded, with its labels and path."""
    labels, path = saved_model(spark, data_dir)
    return M.load_model(path), labels, path


def scored_rows(model: PipelineModel, labels: list[str], df: DataFrame, keep: list[str]) -> DataFrame:
    """Row-level scores: kept columns, ``predicted`` and a ``probs`` map per class."""
    out = model.transform(df)
    return out.select(
        *keep,
        F.col(M.PREDICTION_COL).alias("predicted"),
        V.probs_map(labels, vector_to_array("probability")).alias("probs"),
    )


def evaluation_metrics(scored: DataFrame) -> DataFrame:
    """Metrics per split, plus the weighted one-against-one ROC AUC.

    A tree gives all rows of a leaf the same scores.  They are counted once and
    stored, and the metrics read the counts.
    """
    checkpoint_root(scored.sparkSession)
    counts = scored.groupBy("split", "actual", "predicted", "probs").agg(F.count("*").alias("rows")).checkpoint(eager=True)
    metrics = V.classification_metrics(counts, rows="rows")
    auc = V.roc_auc_ovo(counts, rows="rows").select(
        "split", F.lit("roc_auc_ovo_weighted").alias("metric"), F.col("roc_auc").alias("value")
    )
    return metrics.unionByName(auc)


def train_house_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier on the training split, save it, and report validation and test metrics."""
    fitted, _, run = train_and_save(spark, data_dir)
    split = spark.read.parquet(f"{model_root(spark, data_dir)}/runs/{run}/splits")
    held_out = split.where(F.col("split").isin(VALIDATION, TEST))
    scored = scored_rows(fitted.model, fitted.labels, held_out, ["split", F.col(LABEL).alias("actual")])
    return evaluation_metrics(scored)


def predict_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved classifier's probability of every house for every snapshot row."""
    model, labels, _ = ensure_model(spark, data_dir)
    return M.class_probabilities(model, snapshot(spark, data_dir), [KEY], labels)


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the saved classifier in a separate session and score the test split."""
    _, path = saved_model(spark, data_dir)
    session = spark.newSession()
    reloaded = PipelineModel.load(path)
    test = stratified_split(snapshot(session, data_dir), LABEL, KEY).where(F.col("split") == TEST)
    return reloaded.transform(test).select(KEY, M.PREDICTION_COL)


def fit_house_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes of the fitted tree with thresholds in standardized units.

    The tree is fitted on unscaled sparse vectors; ``(x - mean) / scale`` is
    increasing in x, so mapping each threshold gives the tree fitted on the
    standardized vectors.
    """
    labels, path = saved_model(spark, data_dir)
    nodes = M.tree_nodes(spark, path, labels)
    stats = _standardize(spark, data_dir)
    return nodes.join(stats, "position", "left").select(
        "node_id",
        "parent_id",
        "depth",
        "leaf",
        "position",
        F.when(~F.col("leaf"), (F.col("raw_threshold") - F.col("mean")) / F.col("scale")).alias("threshold"),
        "train_rows",
        "predicted_house",
    )


# ------------------------------------------------------------- evaluation


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level scores of a fixed rule: weight 1, +3 when loyalty_0 names the
    house's own organisation, +1 for each later loyalty slot that does."""
    rows = snapshot_split(spark, data_dir)
    houses = M.class_labels(snapshot(spark, data_dir), LABEL)
    weights = []
    for h in houses:
        own = F.lit(f"{h} House")
        w = F.lit(1.0) + 3.0 * (F.col("loyalty_0") == own).cast("double")
        for c in ("loyalty_1", "loyalty_2", "loyalty_3"):
            w = w + (F.col(c) == own).cast("double")
        weights.append(w)
    total = sum(weights[1:], weights[0])
    probs = F.map_from_arrays(F.array(*[F.lit(h) for h in houses]), F.array(*[w / total for w in weights]))
    best = F.array_min(F.array(*[F.struct((-w).alias("w"), F.lit(h).alias("h")) for w, h in zip(weights, houses)]))
    return rows.select(KEY, "split", F.col(LABEL).alias("actual"), probs.alias("probs"), best["h"].alias("predicted"))


def baseline_house_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-house probabilities and a prediction of the fixed rule for every snapshot row."""
    scored = baseline_scores(spark, data_dir)
    return scored.select(
        KEY, "split", "actual", F.explode("probs").alias("house", "probability"), "predicted"
    )


def _stored_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level rule scores checkpointed once; the metric jobs read them several times."""
    checkpoint_root(spark)
    return baseline_scores(spark, data_dir).checkpoint(eager=True)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.classification_metrics(_stored_baseline_scores(spark, data_dir))


def roc_auc_one_vs_one(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.roc_auc_ovo(_stored_baseline_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _stored_baseline_scores(spark, data_dir)
    houses = M.class_labels(snapshot(spark, data_dir), LABEL)
    return V.confusion_matrix(scored, houses)


# ------------------------------------------------------------- explanation


def explain_house_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Shapley values of every validation row's class probabilities."""
    model, labels, _ = ensure_model(spark, data_dir)
    split = stored_split(spark, data_dir)
    examples = split.where(F.col("split") == VALIDATION).select(KEY, *MODEL_INPUTS)
    background = sample_n(split.where(F.col("split") == TRAIN), BACKGROUND_ROWS, KEY).select(KEY, *MODEL_INPUTS)
    spec = M.ModelSpec()
    return shapley_values(model, examples, background, KEY, list(spec.inputs), M.block_columns(spec), labels).select(
        KEY, "house", "feature", "contribution"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inputs ranked per house by mean absolute Shapley contribution."""
    return importance_op(explain_house_predictions(spark, data_dir))


def explain_batch_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inputs ranked per house by mean absolute Shapley contribution over all scored roster rows.

    Roster rows with equal inputs have equal contributions, so each combination
    is explained once and weighted by its rows.
    """
    model, labels, _ = ensure_model(spark, data_dir)
    spec = M.ModelSpec()
    inputs = features_for_scoring(read_table(spark, data_dir, ROSTER)).groupBy(*spec.inputs).agg(F.count("*").alias("rows"))
    examples = inputs.select(F.struct("*").alias("example"), *spec.inputs)
    train = snapshot_split(spark, data_dir).where(F.col("split") == TRAIN)
    background = sample_n(train, BACKGROUND_ROWS, KEY).select(F.col(KEY).alias("example"), *spec.inputs)
    found = shapley_values(model, examples, background, "example", list(spec.inputs), M.block_columns(spec), labels)
    return importance_op(found.select("house", "feature", "contribution", "example.rows"), "rows")
