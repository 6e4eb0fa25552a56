"""The fitted segmentation model as a Spark ML ``PipelineModel``.

Stages: cap -> log -> standardise -> project (see ``features``), then
``NearestCentroidModel`` (cluster of the nearest stored center) and
``SegmentLabelModel`` (cluster -> segment name -> marketing action). All
fitted state lives in Params, so ``save``/``load`` round-trips the model and a
loaded model scores new customers without re-estimating anything.
"""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.kmeans import nearest_center


class NearestCentroidModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``Cluster``: index of the nearest center (ties to the lowest)."""

    centers = Param(Params._dummy(), "centers", "cluster centers as JSON rows", typeConverter=TypeConverters.toString)
    inputCols = Param(Params._dummy(), "inputCols", "coordinate columns", typeConverter=TypeConverters.toListString)

    def __init__(self, centers: list[list[float]] | None = None, inputCols: list[str] | None = None):
        super().__init__()
        self._setDefault(centers="[]", inputCols=["PC1", "PC2"])
        if centers is not None:
            self._set(centers=json.dumps([[float(v) for v in c] for c in centers]))
        if inputCols is not None:
            self._set(inputCols=inputCols)

    def getCenters(self) -> list[list[float]]:
        return json.loads(self.getOrDefault(self.centers))

    def _transform(self, df: DataFrame) -> DataFrame:
        x, y = self.getOrDefault(self.inputCols)
        return df.withColumn("Cluster", nearest_center(self.getCenters(), x, y))


class SegmentLabelModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``SegmentName`` by cluster and ``RecommendedMarketingAction`` by name."""

    clusterNames = Param(Params._dummy(), "clusterNames", "cluster -> segment name (JSON)",
                         typeConverter=TypeConverters.toString)
    segmentActions = Param(Params._dummy(), "segmentActions", "segment name -> action (JSON)",
                           typeConverter=TypeConverters.toString)

    def __init__(self, clusterNames: dict[int, str] | None = None, segmentActions: dict[str, str] | None = None):
        super().__init__()
        self._setDefault(clusterNames="{}", segmentActions="{}")
        if clusterNames is not None:
            self._set(clusterNames=json.dumps({str(k): v for k, v in clusterNames.items()}))
        if segmentActions is not None:
            self._set(segmentActions=json.dumps(segmentActions))

    def getClusterNames(self) -> dict[int, str]:
        return {int(k): v for k, v in json.loads(self.getOrDefault(self.clusterNames)).items()}

    def getSegmentActions(self) -> dict[str, str]:
        return json.loads(self.getOrDefault(self.segmentActions))

    def _transform(self, df: DataFrame) -> DataFrame:
        names = self.getClusterNames()
        actions = self.getSegmentActions()
        name_map = F.create_map(*[x for k, v in sorted(names.items()) for x in (F.lit(k).cast("long"), F.lit(v))])
        action_map = F.create_map(*[x for k, v in sorted(actions.items()) for x in (F.lit(k), F.lit(v))])
        named = df.withColumn("SegmentName", F.try_element_at(name_map, F.col("Cluster")) if names else F.lit(None).cast("string"))
        action = F.try_element_at(action_map, F.col("SegmentName")) if actions else F.lit(None).cast("string")
        return named.withColumn("RecommendedMarketingAction", action)


def segmentation_model(preparation: PipelineModel, centers, names: dict[int, str], actions: dict[str, str]) -> PipelineModel:
    """Join the fitted preparation stages with the clustering and the lookups."""
    return PipelineModel(stages=[*preparation.stages, NearestCentroidModel(centers), SegmentLabelModel(names, actions)])


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
