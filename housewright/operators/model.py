"""The house classifier as a Spark ML pipeline of built-in stages.

Stages, all fitted on training rows only:

1. ``SQLTransformer`` prefixes category values (an empty category would
   otherwise be an empty attribute name) and maps a null text to ``""``.
2. ``StringIndexer`` (code-point order, unseen values kept in an extra bucket)
   and ``OneHotEncoder`` (``dropLast`` removes exactly that bucket, so an
   unseen value gives no indicator).
3. ``RegexTokenizer`` -> ``NGram`` -> ``CountVectorizerModel`` over a
   vocabulary chosen by :func:`~housewright.operators.encode.fit_vocabulary`,
   ``ElementwiseProduct`` with ``ln((1 + m) / (1 + df)) + 1`` and a unit-length
   ``Normalizer``.
4. ``VectorSizeHint`` (so the pipeline can score streams), ``VectorAssembler``, ``VectorSlicer``, then a one-tree
   ``RandomForestClassifier`` without bootstrap: a Gini decision tree that samples features at each split.
   Spark's tree learner holds every position of every row, zeros included, so the slicer hands it only
   positions that can split: those filled in as many rows as a leaf must hold.
5. ``IndexToString`` turns the class index back into a house.

Centring and scaling are left out of the fitted model: a tree split on
``(x - mean) / scale`` partitions rows exactly as a split on ``x`` at the
mapped threshold, and skipping the centring keeps vectors sparse.  The
standardised thresholds are reported by :func:`tree_nodes`.

Fitted models are saved under the shared work folder, one folder per run,
and recorded in an append-only registry table; scoring jobs load the latest
run recorded for their data.
"""

from __future__ import annotations

import math
import time
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    IndexToString,
    NGram,
    Normalizer,
    OneHotEncoder,
    OneHotEncoderModel,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
    VectorSizeHint,
    VectorSlicer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housewright.functions.draws import DEFAULT_SEED
from housewright.functions.text import MODEL_TOKEN
from housewright.operators.encode import MAX_TERMS, fit_vocabulary
from housewright.workspace import checkpoint_root, read_written

CATEGORY_PREFIX = "v:"
# Layout version of saved models; bumped when the stage list changes.
MODEL_FORMAT = "3"
PREDICTION_COL = "house_predicted"


@dataclass(frozen=True)
class ModelSpec:
    """Inputs, label and tree settings of the classifier."""

    label: str = "house"
    categorical: tuple = ("loyalty_0", "loyalty_1", "loyalty_2", "loyalty_3", "skills_1", "skills_2")
    text: str = "skills_0"
    max_terms: int = MAX_TERMS
    max_depth: int = 9
    max_features: float = 0.7928191300897695
    min_samples_leaf: float = 0.06071843034223398
    min_samples_split: float = 0.07323649756032063
    seed: int = DEFAULT_SEED
    max_bins: int = 32

    @property
    def inputs(self) -> list[str]:
        return [self.text, *self.categorical]

    def with_params(self, **kw) -> "ModelSpec":
        values = {**self.__dict__, **kw}
        return ModelSpec(**values)


@dataclass
class FittedModel:
    model: PipelineModel
    labels: list[str]
    feature_size: int
    train_rows: int
    vocabulary: list = field(default_factory=list)


def _prefixed(c: str) -> str:
    return f"_cat_{c}"


def feature_stages(spec: ModelSpec, vocabulary: list[str], idf: list[float]) -> list:
    """The unfitted feature stages (indexers are fitted with the pipeline)."""
    cats = list(spec.categorical)
    select = ", ".join(
        [f"concat('{CATEGORY_PREFIX}', `{c}`) AS `{_prefixed(c)}`" for c in cats]
        + [f"coalesce(`{spec.text}`, '') AS `_text`"]
    )
    prep = SQLTransformer(statement=f"SELECT *, {select} FROM __THIS__")
    indexer = StringIndexer(
        inputCols=[_prefixed(c) for c in cats],
        outputCols=[f"_idx_{c}" for c in cats],
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    )
    onehot = OneHotEncoder(
        inputCols=[f"_idx_{c}" for c in cats],
        outputCols=[f"_ohe_{c}" for c in cats],
        dropLast=True,
        handleInvalid="error",
    )
    tokens = RegexTokenizer(
        inputCol="_text", outputCol="_tokens", pattern=MODEL_TOKEN, gaps=False, toLowercase=True, minTokenLength=1
    )
    bigrams = NGram(n=2, inputCol="_tokens", outputCol="_bigrams")
    terms = SQLTransformer(statement="SELECT *, concat(_tokens, _bigrams) AS _terms FROM __THIS__")
    stages = [prep, indexer, onehot, tokens, bigrams, terms]
    if vocabulary:
        stages += [
            CountVectorizerModel.from_vocabulary(vocabulary, inputCol="_terms", outputCol="_tf"),
            ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="_tf", outputCol="_tfidf_raw"),
            Normalizer(p=2.0, inputCol="_tfidf_raw", outputCol="_tfidf"),
            VectorSizeHint(inputCol="_tfidf", size=len(vocabulary), handleInvalid="error"),
        ]
        text_cols = ["_tfidf"]
    else:
        text_cols = []
    stages.append(VectorAssembler(inputCols=[f"_ohe_{c}" for c in cats] + text_cols, outputCol="features"))
    return stages


def block_columns(spec: ModelSpec) -> dict[str, str]:
    """Input column -> the vector column holding its block of the feature vector."""
    out = {spec.text: "_tfidf"}
    out.update({c: f"_ohe_{c}" for c in spec.categorical})
    return out


def class_labels(df: DataFrame, label: str) -> list[str]:
    """Distinct labels in code-point order: the classes, which are part of a model."""
    return [r[0] for r in df.select(label).distinct().orderBy(label).collect()]


@dataclass
class EncodedTrain:
    """Fitted feature stages with the encoded training rows (lineage cut by a checkpoint)."""

    features: PipelineModel
    encoded: DataFrame
    labels: list[str]
    rows: int
    filled: list[int]  # by position, the rows with a value other than 0
    vocabulary: list = field(default_factory=list)

    @property
    def size(self) -> int:
        return len(self.filled)


def fit_features(train: DataFrame, spec: ModelSpec = ModelSpec(), key: str = "row_id") -> EncodedTrain:
    """Fit the encoders on ``train`` and encode it once for any number of tree fits."""
    spark = train.sparkSession
    labels = class_labels(train, spec.label)
    vocab_rows = fit_vocabulary(train, key, spec.text, spec.max_terms).orderBy("index").collect()
    vocabulary = [r["term"] for r in vocab_rows]
    idf = [float(r["idf"]) for r in vocab_rows]
    features = Pipeline(stages=feature_stages(spec, vocabulary, idf)).fit(train)
    label_map = F.create_map(*[x for i, h in enumerate(labels) for x in (F.lit(h), F.lit(float(i)))])
    encoded = features.transform(train).select("features", label_map[F.col(spec.label)].alias("_label"))
    checkpoint_root(spark)
    encoded = encoded.checkpoint(eager=True)
    m = encoded.count()
    filled = encoded.select(Summarizer.numNonZeros(F.col("features"))).head()[0].toArray().astype(int).tolist() if m else []
    return EncodedTrain(features=features, encoded=encoded, labels=labels, rows=m, filled=filled, vocabulary=vocab_rows)


def fit_tree(enc: EncodedTrain, spec: ModelSpec = ModelSpec()) -> FittedModel:
    """Fit the Gini tree on encoded rows and join it to the feature stages.

    Spark's tree has no limit on the rows of a node that is split.  Leaves of at
    least half as many rows keep it.

    No value is below 0, so a split parts rows that have a value at its position
    from others.  Positions with fewer such rows than a leaf must hold can't be
    split; each split draws its share of the rest.  A row fills few positions, so
    few are left however many values the inputs have.
    """
    smallest = max(math.ceil(spec.min_samples_leaf * enc.rows), math.ceil(spec.min_samples_split * enc.rows / 2), 1)
    usable = [position for position, rows in enumerate(enc.filled) if rows >= smallest] or [0]
    slicer = VectorSlicer(inputCol="features", outputCol="_usable", indices=usable)
    tree = RandomForestClassifier(
        featuresCol="_usable",
        labelCol="_label",
        numTrees=1,
        bootstrap=False,
        subsamplingRate=1.0,
        featureSubsetStrategy=str(max(1, round(spec.max_features * len(usable)))),
        minInstancesPerNode=smallest,
        maxDepth=spec.max_depth,
        impurity="gini",
        maxBins=spec.max_bins,
        seed=spec.seed,
    ).fit(slicer.transform(enc.encoded).select("_usable", "_label"))
    to_house = IndexToString(inputCol="prediction", outputCol=PREDICTION_COL, labels=enc.labels)
    model = PipelineModel(stages=[*enc.features.stages, slicer, tree, to_house])
    return FittedModel(model=model, labels=enc.labels, feature_size=enc.size, train_rows=enc.rows, vocabulary=enc.vocabulary)


def fit_house_model(train: DataFrame, spec: ModelSpec = ModelSpec(), key: str = "row_id") -> FittedModel:
    """Fit encoders and the tree on ``train`` and return one :class:`PipelineModel`."""
    return fit_tree(fit_features(train, spec, key), spec)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Append ``house_predicted`` (and the model's probability vector) to ``df``."""
    return model.transform(df)


def class_probabilities(model: PipelineModel, df: DataFrame, keys: list[str], labels: list[str]) -> DataFrame:
    """``(keys..., house, probability)``: one row per input row and class."""
    scored = model.transform(df).select(*keys, vector_to_array("probability").alias("_p"))
    names = F.array(*[F.lit(h) for h in labels])
    return scored.select(
        *keys,
        F.inline(F.arrays_zip(names.alias("house"), F.col("_p").alias("probability"))),
    )


def feature_size(model: PipelineModel) -> int:
    """Positions of the vector that a model's encoders assemble."""
    indicators = [size - 1 for s in model.stages if isinstance(s, OneHotEncoderModel) for size in s.categorySizes]
    return sum(indicators) + sum(len(s.vocabulary) for s in model.stages if isinstance(s, CountVectorizerModel))


def tree_stage(model: PipelineModel):
    return [s for s in model.stages if s.__class__.__name__ == "RandomForestClassificationModel"][0]


# ---------------------------------------------------------------- registry


def save_model(spark: SparkSession, fitted: FittedModel, root: str, run: str) -> str:
    """Save a fitted model to ``<root>/runs/<run>/model`` and record it in the registry."""
    path = f"{root.rstrip('/')}/runs/{run}/model"
    fitted.model.write().save(path)
    entry = {
        "run_id": F.lit(run),
        "model_path": F.lit(path),
        "labels": F.array(*map(F.lit, fitted.labels)).cast("array<string>"),
        "feature_size": F.lit(fitted.feature_size).cast("int"),
        "train_rows": F.lit(fitted.train_rows).cast("long"),
        "created_at": F.lit(time.time()),
    }
    # Built by Spark itself, so that one row does not start Python workers.
    row = spark.range(1, numPartitions=1).select(*[value.alias(name) for name, value in entry.items()])
    row.write.mode("append").parquet(f"{root.rstrip('/')}/registry")
    return path


def latest_model_entry(spark: SparkSession, root: str):
    """The newest registry entry under ``root``, or None when nothing was saved."""
    reg = read_written(spark, f"{root.rstrip('/')}/registry")
    if reg is None:
        return None
    rows = reg.orderBy(F.desc("created_at"), F.desc("run_id")).limit(1).collect()
    return rows[0] if rows else None


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def tree_nodes(spark: SparkSession, fitted_path: str, labels: list[str]) -> DataFrame:
    """One row per node of the saved tree: ids, depth, split, training rows, majority house.

    The node table is read from the saved model's Parquet data; its size is
    bounded by the depth limit, so depths and parents are resolved on the
    driver from at most 2^(depth+1) - 1 rows.
    """
    model = PipelineModel.load(fitted_path)
    stages = model.stages
    idx = [i for i, s in enumerate(stages) if s.__class__.__name__ == "RandomForestClassificationModel"][0]
    stage_dirs = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{fitted_path}/stages")
    fs = stage_dirs.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    name = [
        s.getPath().getName() for s in fs.listStatus(stage_dirs) if s.getPath().getName().startswith(f"{idx}_")
    ][0]
    positions = stages[idx - 1].getIndices()
    data = spark.read.parquet(f"{fitted_path}/stages/{name}/data").where(F.col("treeID") == 0)
    rows = data.select("nodeData.*").collect()
    by_id = {r["id"]: r for r in rows}

    def as_threshold(r) -> tuple[float, bool]:
        """The split as 'value <= threshold goes first', and whether children swap.

        Indicator positions carry binary attributes, so the tree splits them as
        two categories: left categories [0] means 0 goes left (threshold 0.5),
        [1] means 1 goes left, so the children are listed the other way round.
        """
        values = list(r["split"]["leftCategoriesOrThreshold"])
        if r["split"]["numCategories"] < 0:
            return float(values[0]), False
        return 0.5, 0.0 not in values

    parent: dict[int, int | None] = {}
    depth: dict[int, int] = {}
    child_ids = {c for r in rows for c in (r["leftChild"], r["rightChild"]) if c >= 0}
    root = [i for i in by_id if i not in child_ids][0]
    stack = [(root, None, 0)]
    order = {}
    out = []
    while stack:
        node, par, d = stack.pop()
        order[node] = len(order)
        parent[node], depth[node] = par, d
        r = by_id[node]
        if r["leftChild"] >= 0:
            first, second = r["leftChild"], r["rightChild"]
            if as_threshold(r)[1]:
                first, second = second, first
            stack.append((second, node, d + 1))
            stack.append((first, node, d + 1))
    for node, r in by_id.items():
        leaf = r["leftChild"] < 0
        stats = list(r["impurityStats"] or [])
        out.append(
            (
                order[node],
                order[parent[node]] if parent[node] is not None else None,
                depth[node],
                leaf,
                None if leaf else positions[r["split"]["featureIndex"]],
                None if leaf else as_threshold(r)[0],
                int(round(sum(stats))),
                labels[int(r["prediction"])],
            )
        )
    return spark.createDataFrame(
        out,
        "node_id int, parent_id int, depth int, leaf boolean, position int, raw_threshold double, "
        "train_rows bigint, predicted_house string",
    )


def tree_leaves(tree) -> list[tuple[list[tuple[int, float, bool]], list[float]]]:
    """Each leaf of the fitted tree: its conditions (position, cut, whether above the cut) and class probabilities.

    A continuous split cuts at its threshold; a two-category split of an
    indicator cuts between 0 and 1 (at 0.5).  The tree is bounded by its depth
    limit, so walking it on the driver visits at most 2^(depth+1) - 1 nodes.
    """
    found, stack = [], [(tree._java_obj.trees()[0].rootNode(), [])]
    while stack:
        node, path = stack.pop()
        if node.getClass().getSimpleName() != "InternalNode":
            stats = list(node.impurityStats().stats())
            found.append((path, [n / sum(stats) for n in stats]))
            continue
        split, position = node.split(), int(node.split().featureIndex())
        if split.getClass().getSimpleName() == "ContinuousSplit":
            cut, left_above = float(split.threshold()), False
        else:
            cut, left_above = 0.5, 0.0 not in list(split.leftCategories())
        stack += [(node.leftChild(), [*path, (position, cut, left_above)]), (node.rightChild(), [*path, (position, cut, not left_above)])]
    return found
