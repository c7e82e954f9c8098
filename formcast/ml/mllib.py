"""Extended PySpark wrappers for the MLlib tree ensembles used for scoring and persistence.

PySpark discovers a model's params by reading all its attributes, which wraps every tree and takes
seconds per model. It also does not expose MLlib's APIs for building or truncating a model.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.ml import regression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.ml.histograms import Tree

# Maps a split to its feature vector index and threshold (the largest value that goes left).
SplitResolver = Callable[[int, int, bool], tuple[int, float]]

# The bytes that precede the length and elements of an int array in Java serialisation.
_SERIALIZED_INT_ARRAY_HEADER = b"[I" + bytes.fromhex("4dba602676eab2a5 020000 78 70")


class _LazyTreesMixin:
    @property
    def trees(self) -> list[regression.DecisionTreeRegressionModel]:
        """The individual trees, exposed as a plain property so that param discovery skips it."""
        return super().trees


class GBTRegressionModel(_LazyTreesMixin, regression.GBTRegressionModel):
    """A gradient-boosted model that is fast to instantiate and can be truncated."""

    def first(self, spark: SparkSession, n_trees: int) -> "GBTRegressionModel":
        """Return a copy of this model truncated to its first ``n_trees`` trees."""
        java_model = self._java_obj
        truncated = spark._jvm.org.apache.spark.ml.regression.GBTRegressionModel(
            java_model.uid(),
            java_model.trees()[:n_trees],
            java_model.treeWeights()[:n_trees],
            java_model.numFeatures(),
        )
        model = self._copyValues(GBTRegressionModel(truncated))
        model.set(model.maxIter, n_trees)
        model._transfer_params_to_java()
        return model


class RandomForestRegressionModel(
    _LazyTreesMixin, regression.RandomForestRegressionModel
):
    """A random forest model that is fast to instantiate."""


class RandomForestRegressor(regression.RandomForestRegressor):
    """A random forest estimator that returns this module's :class:`RandomForestRegressionModel`."""

    def _create_model(self, java_model) -> RandomForestRegressionModel:
        return RandomForestRegressionModel(java_model)


def _to_java_array(spark: SparkSession, element_type, items: Sequence):
    array = spark.sparkContext._gateway.new_array(element_type, len(items))
    for i, item in enumerate(items):
        array[i] = item
    return array


def _to_java_trees(
    spark: SparkSession, trees: Sequence[Tree], resolve_split: SplitResolver, width: int
):
    """Convert ``trees`` to a Java array of MLlib decision tree models.

    Each node gets a row count of 1 and the total gain of its rows, preserving feature importances.
    """
    jvm = spark._jvm
    package = spark._jvm.org.apache.spark
    leaf_cls = package.ml.tree.LeafNode
    internal_cls = package.ml.tree.InternalNode
    split_cls = package.ml.tree.ContinuousSplit
    model_cls = package.ml.regression.DecisionTreeRegressionModel
    impurity_stats = package.mllib.tree.impurity.VarianceCalculator(
        _to_java_array(spark, jvm.double, [1.0, 0.0, 0.0]), 1
    )

    def build_subtree(tree: Tree, node: int):
        if node not in tree.splits:
            return leaf_cls(tree.values[node], math.nan, impurity_stats)
        children = build_subtree(tree, 2 * node), build_subtree(tree, 2 * node + 1)
        split = split_cls(*resolve_split(*tree.splits[node]))
        return internal_cls(
            tree.values[node],
            math.nan,
            tree.gains[node],
            *children,
            split,
            impurity_stats,
        )

    return _to_java_array(
        spark, model_cls, [model_cls(build_subtree(tree, 1), width) for tree in trees]
    )


def _configure_model(model, **params):
    model._set(labelCol="target", **params)._transfer_params_to_java()
    return model


def build_gbt_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    weights: Sequence[float],
    resolve_split: SplitResolver,
    width: int,
    **params,
) -> GBTRegressionModel:
    """Build a GBT model that predicts the weighted sum of ``trees`` from ``width`` features."""
    java_model = spark._jvm.org.apache.spark.ml.regression.GBTRegressionModel(
        GBTRegressionModel._randomUID(),
        _to_java_trees(spark, trees, resolve_split, width),
        _to_java_array(spark, spark._jvm.double, [float(weight) for weight in weights]),
        width,
    )
    return _configure_model(
        GBTRegressionModel(java_model), maxIter=len(trees), **params
    )


def build_forest_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    resolve_split: SplitResolver,
    width: int,
    **params,
) -> RandomForestRegressionModel:
    """Build a random forest model that predicts the mean of ``trees`` from ``width`` features."""
    java_model = spark._jvm.org.apache.spark.ml.regression.RandomForestRegressionModel(
        RandomForestRegressionModel._randomUID(),
        _to_java_trees(spark, trees, resolve_split, width),
        width,
    )
    return _configure_model(
        RandomForestRegressionModel(java_model), numTrees=len(trees), **params
    )


def sample_rows_for_splits(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the rows that MLlib would use to find a random forest's split thresholds.

    The sample depends on partitioning and row order.
    """
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sample_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, df._jdf.schema()), spark
    )


def compute_bootstrap_counts(
    positions_df: DataFrame, trees: int, seed: int
) -> DataFrame:
    """Compute MLlib's per-tree bootstrap counts for each row, based on its partition and position.

    A row's ``draws`` are big-endian 32-bit integers extracted from a Java-serialised BaggedPoint.
    """
    spark = positions_df.sparkSession
    package = spark._jvm.org.apache.spark
    bagged_point = package.ml.tree.impl.BaggedPoint
    encoders = package.sql.Encoders
    placeholder_rdd = getattr(positions_df.select(F.lit(""))._jdf, "as")(
        encoders.STRING()
    ).rdd()
    equal_weights = getattr(bagged_point, "convertToBaggedRDD$default$5")()
    bagged_rdd = bagged_point.convertToBaggedRDD(
        placeholder_rdd, 1.0, trees, True, equal_weights, seed
    )
    encoder = encoders.javaSerialization(bagged_rdd.elementClassTag())
    serialised_df = DataFrame(
        spark._jsparkSession.createDataset(bagged_rdd, encoder).toDF(), spark
    )
    header = _SERIALIZED_INT_ARRAY_HEADER + trees.to_bytes(4)
    offset = serialised_df.first().value.index(header) + len(header)
    return serialised_df.select(
        F.substring("value", offset + 1, 4 * trees).alias("draws")
    )
