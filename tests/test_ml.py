"""Tests for the Spark ML pipeline stages."""

from pyspark.ml import Pipeline, PipelineModel

from tests.comparison import assert_same_rows
from tillwatch.ml import AnomalyDetector
from tillwatch.operators.scoring import score
from tillwatch.operators.splitting import with_split
from tillwatch.operators.training import fit_model
from tillwatch.plans.inputs import load_payments


def test_saved_pipeline_scores_match_operators(spark, small_data, tmp_path):
    payments = load_payments(spark, small_data)
    path = str(tmp_path / "stages")
    Pipeline(stages=[AnomalyDetector(thorough=False, threshold=1.0)]).fit(
        payments
    ).save(path)
    expected = score(payments, fit_model(with_split(payments)).model, threshold=1.0)
    assert_same_rows(PipelineModel.load(path).transform(payments), expected)
