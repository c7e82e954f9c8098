"""Models that predict a player's running mean, optionally shrunk towards a group prior."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.functions.scalars import shrink_to_prior
from formcast.ml.base import FoldEstimator, StoredModel, TableModel
from formcast.ml.folds import Fold, explode_training_rows
from formcast.sources.scratch import materialise

# SQL expression for the grouping key of each prior.
PRIOR_KEYS = {"global": "0L", "team": "team_code", "position": "element_type"}

# Candidate prior weights, in equivalent appearances: log-spaced from 10 to 100.
PRIOR_WEIGHTS = tuple(10 ** (1 + step / 19) for step in range(20))


def compute_prior_means(rows: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Return the training row count and mean target for each fold, prior and group."""
    stack_args = ", ".join(f"'{prior}', {key}" for prior, key in PRIOR_KEYS.items())
    return (
        explode_training_rows(rows, folds)
        .selectExpr(
            "fold",
            "target",
            f"stack({len(PRIOR_KEYS)}, {stack_args}) AS (prior, group_key)",
        )
        .dropna(subset="group_key")
        .groupBy("fold", "prior", "group_key")
        .agg(F.count("*").alias("train_rows"), F.avg("target").alias("mean_target"))
    )


def aggregate_training_stats(train: DataFrame) -> DataFrame:
    """Aggregate training rows into sufficient statistics by ``fold``, ``key`` and appearance count.

    Rows with the same group and appearance count get the same shrinkage, so their means and
    co-moments give the exact error for any prior and weight. Each output row carries its group's
    mean target as ``prior``, and ``is_first`` flags one row per group.
    """
    regr_args = "(target, total_points_mean_all)"
    moments = ["count", "avgx", "avgy", "sxx", "sxy", "syy"]
    stats = train.groupBy("fold", "key", F.col("appearances_sum_all").alias("n")).agg(
        F.count("*").alias("rows"),
        F.sum("target").alias("points"),
        *[F.expr(f"regr_{name}{regr_args} AS {name}") for name in moments],
    )
    group_window = Window.partitionBy("fold", "key")
    group_mean = F.sum("points").over(group_window) / F.sum("rows").over(group_window)
    return stats.select(
        "*",
        F.when(F.col("key").isNotNull(), group_mean).alias("prior"),
        (F.row_number().over(group_window.orderBy("n")) == 1).alias("is_first"),
    )


def evaluate_prior_weights(stats: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return the ``overall`` mean target and squared training ``error`` by fold and weight ``k``."""
    fold_means = stats.groupBy("fold").agg(F.expr("sum(points) / sum(rows) AS overall"))
    trials = stats.join(fold_means, "fold").withColumn(
        "k", F.explode(F.lit(list(weights)))
    )
    bias_sql = "count * pow(mean + share * (avgx - mean) - avgy, 2)"
    variance_sql = "share * share * sxx - 2 * share * sxy + syy"
    return (
        trials.selectExpr(
            "*", "n / (n + k) AS share", "coalesce(prior, overall) AS mean"
        )
        .groupBy("fold", "overall", "k")
        .agg(F.expr(f"coalesce(sum({bias_sql} + {variance_sql}), 0) AS error"))
    )


def blend_with_prior(prior: Column, weight: Column | float) -> Column:
    """Shrink the running mean towards ``prior``, which counts as ``weight`` appearances."""
    return shrink_to_prior(
        F.col("total_points_mean_all"), F.col("appearances_sum_all"), prior, weight
    )


class RunningMean(FoldEstimator):
    """Predicts the player's mean points per appearance to date. Requires no training."""

    def fit_folds(self, rows: DataFrame, folds: Sequence[Fold]) -> dict[Fold, Model]:
        return dict.fromkeys(folds, RunningMeanModel())


class RunningMeanModel(StoredModel):
    """A fitted :class:`RunningMean`."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("prediction", F.col("total_points_mean_all"))


class Shrinkage(FoldEstimator):
    """Shrinks the running mean towards the global, team or position mean of the training target.

    Selects the prior weight in ``weights`` with the lowest training error. Ties go to the smallest.
    """

    def __init__(self, prior: str = "global", weights: Sequence[float] = PRIOR_WEIGHTS):
        super().__init__()
        if prior not in PRIOR_KEYS:
            raise ValueError(f"prior must be one of {list(PRIOR_KEYS)}, not {prior!r}")
        self.prior = prior
        self.weights = sorted(float(weight) for weight in weights)

    def fit_folds(self, rows: DataFrame, folds: Sequence[Fold]) -> dict[Fold, Model]:
        key = PRIOR_KEYS[self.prior]
        train = explode_training_rows(rows, folds).withColumn("key", F.expr(key))
        stats = materialise(aggregate_training_stats(train))
        fold_means = {}
        errors = defaultdict(lambda: dict.fromkeys(self.weights, 0.0))
        for row in evaluate_prior_weights(stats, self.weights).collect():
            fold_means[row.fold], errors[row.fold][row.k] = row.overall, row.error

        def build_model(week: int) -> Model:
            priors = stats.filter(f"is_first AND fold = {week}").select("key", "prior")
            learned = {
                "key": key,
                "overall": fold_means.get(week),
                "trials": [*errors[week].items()],
            }
            return ShrinkageModel(priors, **learned)

        return {fold: build_model(fold.gameweek) for fold in folds}


class ShrinkageModel(TableModel):
    """A fitted :class:`Shrinkage`. Adds a ``prior`` column alongside the prediction.

    Group means stay in the ``priors`` DataFrame, so there is no limit on the number of groups.
    """

    table_name = "priors"

    @property
    def priors(self) -> DataFrame:
        """Lookup table from group ``key`` to ``prior``."""
        return self.table

    @property
    def training_errors(self) -> dict[float, float]:
        """Sum of squared training errors for each candidate weight, in ascending weight order."""
        return dict(self.learned["trials"])

    @property
    def weight(self) -> float:
        """The selected prior weight, in equivalent appearances."""
        return min(self.training_errors, key=self.training_errors.get)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        key = self.learned["key"]
        prior = F.lit(self.learned["overall"]).cast("double")
        if key != PRIOR_KEYS["global"]:
            group_means = self.priors.toDF("_key", "_mean")
            dataset = dataset.join(group_means, F.expr(f"{key} = _key"), "left")
            prior = F.coalesce("_mean", prior)
        output_cols = {
            "prior": prior,
            "prediction": blend_with_prior(prior, self.weight),
        }
        return dataset.withColumns(output_cols).drop("_key", "_mean")
