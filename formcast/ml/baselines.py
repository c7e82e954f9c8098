"""Two simple baselines that show how to implement a model. Neither is registered by default."""

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.ml.base import StoredModel


class LastPointsBaseline(Estimator):
    """Predicts that a player will repeat their most recent score."""

    def _fit(self, dataset: DataFrame) -> Model:
        return LastPointsModel()


class LastPointsModel(StoredModel):
    """Model fitted by :class:`LastPointsBaseline`."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("prediction", F.col("total_points"))


class VenueMeanBaseline(Estimator):
    """Predicts the mean home or away score, or the overall mean if the venue is unknown."""

    def _fit(self, dataset: DataFrame) -> Model:
        is_home = F.col("target_home").cast("boolean")
        target = F.col("target")
        means = dataset.agg(
            F.avg(F.when(is_home, target)).alias("home"),
            F.avg(F.when(~is_home, target)).alias("away"),
            F.avg(target).alias("overall"),
        )
        return VenueMeanModel(**means.first().asDict())


class VenueMeanModel(StoredModel):
    """Model fitted by :class:`VenueMeanBaseline`."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        means = self.learned
        is_home = F.col("target_home").cast("boolean")
        venue_mean = F.when(is_home, means["home"]).when(~is_home, means["away"])
        return dataset.withColumn(
            "prediction", F.coalesce(venue_mean, F.lit(means["overall"]))
        )
