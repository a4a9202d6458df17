import pytest

from headworks.operators import sampling
from tests.support import assert_same_rows, create_df


def test_samples_do_not_depend_on_partitioning(spark):
    is_sampled = sampling.in_sample(0.1, "id")
    sample = spark.range(50_000, numPartitions=2).where(is_sampled)
    assert sample.count() == pytest.approx(5000, abs=300)
    assert_same_rows(
        sample, spark.range(49_999, -1, -1, numPartitions=7).where(is_sampled)
    )


def test_train_test_split_is_independent_of_sampling(spark):
    overlap = spark.range(100_000).where(
        sampling.in_sample(0.1, "id") & sampling.in_test_set(0.2, "id")
    )
    assert overlap.count() == pytest.approx(2000, abs=200)


def test_folds_have_exact_proportions_in_large_and_small_strata(spark):
    df = spark.range(6010).selectExpr(
        "id", "CASE WHEN id < 6001 THEN 0 WHEN id < 6009 THEN 1 ELSE 2 END AS stratum"
    )
    assignments = sampling.assign_stratified_folds(
        df, "stratum", "id", folds=5, test_share=0.2
    )
    assert_same_rows(
        assignments,
        sampling.assign_stratified_folds(
            df.repartition(3), "stratum", "id", folds=5, test_share=0.2
        ),
    )
    for _, stratum in assignments.toPandas().groupby("stratum"):
        assert abs(stratum.is_test.sum() - 0.2 * len(stratum)) < 1
        assert (stratum.fold.isna() == stratum.is_test).all()
        fold_sizes = [(stratum.fold == fold).sum() for fold in range(5)]
        assert max(fold_sizes) - min(fold_sizes) <= 1


def test_class_weights_balance_classes_within_each_group(spark):
    df = create_df(
        spark, "zone string, label int", [("a", 0)] * 3 + [("a", 1), ("b", 1), ("b", 1)]
    )
    weights = (
        sampling.with_class_weights(df, "label", ["zone"])
        .groupBy("zone", "label")
        .sum("class_weight")
    )
    assert sorted(map(tuple, weights.collect())) == [
        ("a", 0, 2),
        ("a", 1, 2),
        ("b", 1, 2),
    ]
