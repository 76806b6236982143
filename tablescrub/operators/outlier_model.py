"""A saved search for distance outliers: fitted once, used by every job that judges records.

The model holds the ranges that scale the measures, the K-means centres, and the fences of each
cluster's distances. All are a few numbers per measure and cluster.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.functions.numeric import is_outlying
from tablescrub.functions.text import quote_ident
from tablescrub.operators.clusters import Centres, assign, fit_kmeans, nearest_centre
from tablescrub.operators.features import complete_rows, scaled, scaled_features
from tablescrub.operators.fences import iqr_fences
from tablescrub.session import cut_lineage


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is worked out once per row.

    A plain projection would be copied into every later expression that uses the column.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


@dataclass(frozen=True)
class OutlierModel:
    """``ranges`` has (measure, least, most), ``fences`` (lower, upper) for each centre."""

    ranges: list[tuple[str, float, float]]
    centres: Centres
    fences: list[tuple[float | None, float | None]]

    def features(self) -> Column:
        """The scaled vector of a record's measures."""
        return F.array(*[scaled(F.col(quote_ident(c)), low, high) for c, low, high in self.ranges])

    def judge(self, records: DataFrame, side: str = "both") -> DataFrame:
        """Add ``features``, ``prediction``, ``distances`` and ``outlier`` to complete records.

        Records with a NULL or NaN measure are left out. With side 'upper' only those unusually
        far from their centre are outliers, with 'lower' only those unusually near.
        """
        complete = complete_rows(records, [c for c, *_ in self.ranges])
        return self.judge_features(_once(complete, "features", self.features()), side)

    def judge_features(self, features: DataFrame, side: str = "both") -> DataFrame:
        """As ``judge``, for rows that have the scaled vector already."""
        if side not in ("both", "upper", "lower"):
            raise ValueError("side must be 'both', 'upper' or 'lower'")
        fence = lambda k, wanted: F.element_at(
            F.array(*[F.lit(f[k] if wanted else None).cast("double") for f in self.fences or [(None, None)]]), F.col("prediction") + 1
        )
        outlier = is_outlying(F.col("distances").cast("double"), fence(0, side != "upper"), fence(1, side != "lower"))
        near = _once(features, "__near", nearest_centre(F.col("features"), self.centres))
        distances = F.sqrt("__near.sq").cast("float")
        return near.withColumns({"prediction": F.col("__near.prediction"), "distances": distances}).withColumn("outlier", outlier).drop("__near")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model, replacing an earlier one."""
        spark.createDataFrame([(json.dumps(asdict(self)),)], "value string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OutlierModel:
        saved = json.loads(spark.read.text(path).first()["value"])
        return cls([tuple(r) for r in saved["ranges"]], saved["centres"], [tuple(f) for f in saved["fences"]])


def distance_fences(assigned: DataFrame, clusters: int) -> list[tuple[float | None, float | None]]:
    """Fences of the distances within each cluster; none for a cluster without records."""
    found = {r["prediction"]: (r["lower"], r["upper"]) for r in iqr_fences(assigned, ["distances"], by=["prediction"]).collect()}
    return [found.get(j, (None, None)) for j in range(clusters)]


def fit_outlier_model(
    records: DataFrame, measures: Sequence[str], id_col: str, k: int, seed: int = 1
) -> tuple[OutlierModel, DataFrame]:
    """The model of all complete records, and these with their scaled vectors."""
    features, ranges = scaled_features(records, measures, id_col)
    features = cut_lineage(features)
    centres = fit_kmeans(features, k, seed=seed)
    assigned = assign(features, centres, distance_type="float").select("prediction", "distances")
    return OutlierModel([(c, *ranges[c]) for c in measures], centres, distance_fences(assigned, len(centres))), features
