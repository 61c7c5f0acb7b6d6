"""Spark ML stages for the detector, which can be combined and saved with other stages in a ``Pipeline``."""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from tillwatch.model.detector import Detector
from tillwatch.operators.scoring import score
from tillwatch.operators.splitting import SEED, with_split
from tillwatch.operators.training import THOROUGH_SETTINGS, TrainingSettings, fit_model
from tillwatch.schema import ALERT_THRESHOLD


class _HasThreshold(Params):
    threshold = Param(
        Params._dummy(),
        "threshold",
        "scores strictly above this are flagged",
        TypeConverters.toFloat,
    )


class AnomalyDetector(
    Estimator, _HasThreshold, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits the feature list, scaler and network on a table of labelled payments."""

    keyCol = Param(
        Params._dummy(),
        "keyCol",
        "the column that identifies a payment",
        TypeConverters.toString,
    )
    thorough = Param(
        Params._dummy(),
        "thorough",
        "whether to converge even on little data",
        TypeConverters.toBoolean,
    )
    seed = Param(
        Params._dummy(),
        "seed",
        "seed of the split, the weights and the shuffles",
        TypeConverters.toInt,
    )

    def __init__(self, **params: object):
        super().__init__()
        self._setDefault(
            threshold=ALERT_THRESHOLD, keyCol="transaction_id", thorough=True, seed=SEED
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> AnomalyDetectorModel:
        seed = self.getOrDefault(self.seed)
        settings = (
            THOROUGH_SETTINGS
            if self.getOrDefault(self.thorough)
            else TrainingSettings()
        )
        fit_result = fit_model(
            with_split(dataset, self.getOrDefault(self.keyCol), seed),
            settings._replace(seed=seed),
        )
        weights = json.dumps(fit_result.model.to_record())
        return AnomalyDetectorModel(
            weights=weights, threshold=self.getOrDefault(self.threshold)
        )


class AnomalyDetectorModel(
    Model, _HasThreshold, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds ``anomaly_score`` and ``is_fraud_prediction`` to a table or stream of payments."""

    weights = Param(
        Params._dummy(),
        "weights",
        "feature list, scaler and network as JSON",
        TypeConverters.toString,
    )

    def __init__(self, **params: object):
        super().__init__()
        self._setDefault(threshold=ALERT_THRESHOLD)
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model = Detector.from_record(json.loads(self.getOrDefault(self.weights)))
        return score(dataset, model, self.getOrDefault(self.threshold))
