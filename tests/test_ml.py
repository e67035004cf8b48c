"""Tests for the Spark ML estimators: pipelines, hyperparameter tuning and persistence."""

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder, TrainValidationSplit
from pyspark.sql import functions as F

from logitloom import Adadelta, Ftrl
from logitloom.ml import AdadeltaClassifier, FtrlClassifier
from tests.support import plain
from tests.support.frames import examples, frame, collect_sorted

ROWS = [(1.0, "a,x"), (0.0, "b,x"), (1.0, "a,"), (0.0, ",y"), (0.0, "b,y")]
ENCODED_ROWS = [(label, plain.encode_fields(text)) for label, text in ROWS]


@pytest.fixture
def views(spark):
    rows = [
        (price < 50, float(price), f"brand, no. {price % 3}") for price in range(100)
    ]
    return frame(spark, rows, "clicked boolean, price double, brand string")


def test_estimator_defaults_match_optimizer_defaults():
    assert FtrlClassifier().getOptimizer() == Ftrl()
    assert AdadeltaClassifier().getOptimizer() == Adadelta()


def test_setters_chain_and_validate_eagerly():
    ftrl = (
        FtrlClassifier()
        .setAlpha(0.5)
        .setBeta(2)
        .setL1(0.1)
        .setL2(0)
        .setPositiveWeight(3)
        .setTruncation(0.01)
    )
    assert ftrl.getOptimizer() == Ftrl(
        alpha=0.5, beta=2, l1=0.1, l2=0, positive_weight=3, truncation=0.01
    )
    adadelta = AdadeltaClassifier().setRho(1).setEpsilon(0.1).setMaxIter(2)
    assert adadelta.getOptimizer() == Adadelta(rho=1, epsilon=0.1, rounds=2)
    invalid_cases = [
        (ftrl.setAlpha, 0),
        (ftrl.setL1, math.nan),
        (ftrl.setNumPartitions, 0),
        (ftrl.setHandleInvalid, "keep"),
        (ftrl.setAdmissionRates, {"1#": 2}),
        (adadelta.setRho, 1.5),
    ]
    for setter, value in invalid_cases:
        with pytest.raises(ValueError, match="must be"):
            setter(value)


def test_model_exposes_state_history_and_export(spark):
    model = (
        AdadeltaClassifier(maxIter=2, l2=0.1)
        .setTrackLoss(True)
        .setNumPartitions(3)
        .fit(examples(spark, ROWS))
    )
    plain.assert_model_equal(
        model.state, plain.train(ENCODED_ROWS, Adadelta(rounds=2, l2=0.1))
    )
    assert model.history.orderBy("iteration").first().mean_loss == pytest.approx(
        math.log(2)
    )
    exported = {
        feature: tuple(map(float, text.split(",")))
        for feature, text in model.export().collect()
    }
    assert exported == plain.collect_model(model.state)


def test_transform_preserves_all_rows_and_columns(spark, either_join):
    model = FtrlClassifier(maxIter=1).fit(examples(spark, ROWS))
    df = frame(
        spark,
        [("a,unseen", 1.0), ("a,unseen", 1.0), ("", 2.0)],
        "features string, w double",
    )
    input_df = (
        VectorAssembler(inputCols=["w"], outputCol="slot")
        .transform(df)
        .withColumn("a.b", F.create_map("w", "w"))
    )
    scored_df = model.transform(input_df)
    assert scored_df.columns == [
        *input_df.columns,
        "rawPrediction",
        "probability",
        "prediction",
    ]
    result = collect_sorted(scored_df)
    assert [row[:4] for row in result] == collect_sorted(input_df)
    for features, *_, margin, probability, prediction in result:
        assert probability == pytest.approx(
            plain.predict(
                plain.collect_model(model.state), plain.encode_fields(features)
            )
        )
        assert prediction == (margin > 0)


def test_invalid_rows_raise_unless_skipped(spark):
    dirty_df = examples(spark, [*ROWS, (math.nan, "a"), (1.0, None)])
    with pytest.raises(ValueError, match="2 rows have null features or a label"):
        FtrlClassifier().fit(dirty_df)
    model = FtrlClassifier(maxIter=1, handleInvalid="skip").fit(dirty_df)
    assert len(model.transform(dirty_df).collect()) == len(ROWS) + 1
    with pytest.raises(Exception, match="a row has null features"):
        model.setHandleInvalid("error").transform(dirty_df).collect()


def test_zero_admission_rate_excludes_field(spark):
    model = FtrlClassifier(maxIter=1, admissionRates={"1#": 0}).fit(
        examples(spark, ROWS)
    )
    assert set(plain.collect_model(model.state)) == {"2#y", "bias"}


def test_pipeline_saves_and_loads_before_and_after_fitting(views, tmp_path):
    bucketizer = Bucketizer(splits=[0, 50, 100], inputCol="price", outputCol="band")
    classifier = (
        FtrlClassifier(alpha=1.0, maxIter=2)
        .setLabelCol("clicked")
        .setInputCols(["band", "brand"])
    )
    Pipeline(stages=[bucketizer, classifier]).save(f"{tmp_path}/pipeline")
    fitted_model = Pipeline.load(f"{tmp_path}/pipeline").fit(views)
    fitted_model.save(f"{tmp_path}/model")

    loaded_model = PipelineModel.load(f"{tmp_path}/model")
    predictions_df = loaded_model.transform(views)
    assert collect_sorted(predictions_df) == collect_sorted(
        fitted_model.transform(views)
    )
    assert all(row.prediction == row.clicked for row in predictions_df.collect())
    assert "2#brand, no. 1" in plain.collect_model(loaded_model.stages[-1].state)
    assert loaded_model.stages[-1].history.count() == 2


def test_tuning_scores_over_regularized_model_lower(views):
    labeled_df = views.select(
        F.col("clicked").cast("double").alias("label"),
        (F.col("price") < 50).alias("cheap"),
    )
    classifier = FtrlClassifier(inputCols=["cheap"], maxIter=1)
    grid = ParamGridBuilder().addGrid(classifier.l1, [5.0, 0.0]).build()
    evaluator = BinaryClassificationEvaluator()
    tvs = TrainValidationSplit(
        estimator=classifier, estimatorParamMaps=grid, evaluator=evaluator, seed=1
    )
    assert tvs.fit(labeled_df).validationMetrics == [0.5, 1.0]
    cv = CrossValidator(
        estimator=classifier,
        estimatorParamMaps=grid,
        evaluator=evaluator,
        numFolds=2,
        seed=1,
    )
    assert cv.setParallelism(2).fit(labeled_df).avgMetrics == [0.5, 1.0]
