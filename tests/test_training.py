import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import Observation
from pyspark.sql import functions as F

from sluice.operators import features, predictions, training
from sluice.plans import train
from sluice.plans.monitoring_sets import sets_from_source

from tabletest import assert_same_rows


@pytest.fixture(scope="module")
def sets(spark, sf001):
    return sets_from_source(spark, sf001)


def test_split_is_fixed_by_seed_and_key(spark, sets):
    a = features.split_train_test(sets.baseline).select("contract_number", "split")
    b = features.split_train_test(sets.baseline.repartition(7)).select("contract_number", "split")
    assert a.exceptAll(b).count() == 0
    n = a.count()
    n_test = a.filter(F.col("split") == "test").count()
    assert abs(n_test - 0.2 * n) <= 3 * (0.16 * n) ** 0.5 + 1
    c = features.split_train_test(sets.baseline, seed=7).select("contract_number", "split")
    assert a.exceptAll(c).count() > 0


def test_models_score_after_the_session_has_observed_a_table(spark):
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("n")).collect()
    rows = spark.createDataFrame([(Vectors.dense(k % 5, k), float(k % 2)) for k in range(40)], ["scaled_features", "label"])
    for name in ("random_forest_classifier", "logistic_regression"):
        model = training.fit_model(name, rows)
        assert training.with_scores(model.transform(rows)).filter("score between 0 and 1").count() == 40


def test_rows_are_scored_once_for_all_their_aucs(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(k):
        seen.add(1)
        return k / 100

    rows = spark.range(100).select(score("id").alias("score"), (F.col("id") >= 50).cast("int").alias("is_non_profit"))
    assert train.aucs_of(rows.withColumn("prediction01", F.lit(1)), "score", "prediction01") == (1.0, 0.5)
    assert seen.value == 100


def test_unknown_and_null_categories_encode_as_zeros(spark):
    fit = spark.createDataFrame(
        [(100.0, 1.0, 2.0, 3.0, "LBE", 1, 0, 1), (50.0, None, 1.0, float("nan"), "Non-LBE", 0, 1, 0), (70.0, 2.0, 1.0, 1.0, "LBE", 1, 0, 1)],
        "contract_awarded_amount double, purchase_orders_outstanding double, payments_made double, "
        "remaining_contract_award_amount double, project_team_lbe_status string, has_outstanding_orders int, "
        "is_sole_source int, is_non_profit int",
    ).withColumn("contract_number", F.monotonically_increasing_id().cast("string"))
    model = training.fit_features(fit)
    assert features.slot_names(model) == [
        "contract_awarded_amount",
        "purchase_orders_outstanding",
        "payments_made",
        "remaining_contract_award_amount",
        "project_team_lbe_status=LBE",
        "project_team_lbe_status=Non-LBE",
        "has_outstanding_orders=1",
        "has_outstanding_orders=0",
        "is_sole_source=0",
        "is_sole_source=1",
    ]
    unseen = fit.limit(1).withColumn("project_team_lbe_status", F.lit("Other")).union(
        fit.limit(1).withColumn("project_team_lbe_status", F.lit(None).cast("string"))
    )
    rows = train.feature_matrix(fit, unseen).collect()
    for r in rows:
        assert r.features[4:6] == [0.0, 0.0]
    # NULL and NaN amounts are filled with the training mean of the other values
    filled = train.feature_matrix(fit, fit).collect()
    by_award = {r.features[0]: r.features for r in filled}
    assert by_award[50.0][1] == pytest.approx(1.5) and by_award[50.0][3] == pytest.approx(2.0)


def test_models_fit_reload_and_rank_well(spark, sf001, tmp_path):
    s = sets_from_source(spark, sf001)
    prepared = train.prepare(s.baseline)
    for name in training.MODEL_NAMES:
        model = train.fit_pipeline(prepared, name)
        reloaded = train.save_and_reload(model, str(tmp_path / name))
        a = training.score(model, prepared.test).select("contract_number", "score", "prediction01", "is_non_profit")
        b = training.score(reloaded, prepared.test).select("contract_number", "score", "prediction01", "is_non_profit")
        assert a.exceptAll(b).count() == 0
        auc = predictions.auc(a.withColumn("g", F.lit(1)), ["g"], "score").first().auc
        assert auc >= 0.7, (name, auc)
        assert a.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
        assert a.filter((F.col("prediction01") == 1) != (F.col("score") > 0.5)).count() == 0


def test_importances_sum_to_one(spark, sf001):
    rows = train.run_feature_importance(spark, sf001).collect()
    for m in ("random_forest_classifier", "gbt_classifier"):
        imp = [r.importance for r in rows if r.model_name == m]
        assert len(imp) == 10 and all(v >= 0 for v in imp)
        assert sum(imp) == pytest.approx(1.0, abs=1e-9)


def test_train_and_compare_registers_increasing_versions(spark, sf001, tmp_path):
    base = sets_from_source(spark, sf001).baseline
    first = {r.model_name: r for r in train.train_and_compare(base, str(tmp_path)).collect()}
    second = {r.model_name: r for r in train.train_and_compare(base, str(tmp_path)).collect()}
    for name in training.MODEL_NAMES:
        assert first[name].version == 1 and second[name].version == 2
        assert first[name].auc == pytest.approx(second[name].auc)
        assert 0.7 <= first[name].auc <= 1 and 0 <= first[name].auc_label <= 1
    runs = spark.read.parquet(f"{tmp_path}/runs.parquet")
    assert runs.count() == 6 and runs.filter(F.size("params") == 0).count() == 0


def test_batches_are_scored_with_the_best_registered_model(spark, sf0001):
    first = train.run_score_with_best_model(spark, sf0001)
    again = train.run_score_with_best_model(spark, sf0001)
    assert first.count() == sets_from_source(spark, sf0001).assigned.count() > 0
    assert first.exceptAll(again).count() == 0
    used = first.select("model_name", "version").distinct().collect()
    registry = train.feed_registry(spark, sf0001)
    runs = spark.read.parquet(f"{registry}/runs.parquet").join(spark.read.parquet(f"{registry}/model_versions.parquet"), "run_id")
    top = runs.agg(F.max("auc")).first()[0]
    assert len(used) == 1 and runs.filter((F.col("auc") == top) & (F.col("model_name") == used[0].model_name) & (F.col("version") == used[0].version)).count() == 1


SQL_CASES = [
    ("index_categories", train.run_index_categories, train.INDEX_CATEGORIES_SQL),
    ("impute_mean", train.run_impute_mean, train.IMPUTE_MEAN_SQL),
    ("impute_mode", train.run_impute_mode, train.IMPUTE_MODE_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_fitted_parameters_match_sql(spark, odd, name, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)
