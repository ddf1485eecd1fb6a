"""Classify observations as rainy or dry from their measures.

The model is a logistic regression on measures binned into bands. Binning captures nonlinear effects,
such as fog not implying rain and freezing temperatures implying snow, and handles nulls and outliers.
It also allows single-pass training: labelled rows are aggregated to exact counts per band combination
(tens of thousands at most), and the optimizer iterates over those counts.
"""

from __future__ import annotations

from datetime import date, timedelta
from itertools import islice

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, lit, try_divide, when

from skyledger.functions.utc import in_period, today
from skyledger.models.scores import record_scores
from skyledger.plans.star import build_rain_labels
from skyledger.schemas import BRIDGE, DIM_CONDITION, FACT
from skyledger.session import materialize
from skyledger.sources.warehouse import read_table

# Bin edges for each measure; each is the inclusive lower bound of a band. Band 0 is reserved for nulls.
BAND_EDGES = {
    "humidity": (55, 65, 72, 78, 84, 90, 95, 101),
    "cloud_percentage": (40, 55, 65, 75, 83, 90, 96),
    "visibility": (1, 2000, 4000, 7000, 10000),
    "temperature": (0, 1, 10, 20, 61),
    "pressure": (850, 1000, 1007, 1014, 1021),
}
# Maps each band column to its number of bands.
BANDS = {f"{measure}_band": len(edges) + 2 for measure, edges in BAND_EDGES.items()}


def with_bands(facts: DataFrame) -> DataFrame:
    def build_band_sql(measure: str, edges: tuple[int, ...]) -> str:
        edge_count_sql = " + ".join(f"int({measure} >= {edge})" for edge in edges)
        return f"coalesce(1 + {edge_count_sql}, 0) AS {measure}_band"

    return facts.selectExpr(
        "*", *[build_band_sql(measure, edges) for measure, edges in BAND_EDGES.items()]
    )


def fit_rain_model(band_counts: DataFrame) -> Column:
    """Fit the model on ``rows`` counts by band and ``is_rainy``, and return a rain probability expression."""
    counts_by_label = dict(band_counts.groupBy("is_rainy").agg(F.sum("rows")).collect())
    if len(counts_by_label) < 2:
        return lit(
            (counts_by_label.get(True, 0) + 1) / (sum(counts_by_label.values()) + 2)
        )
    one_hot_exprs = [
        f"double({name} = {band})"
        for name, num_bands in BANDS.items()
        for band in range(num_bands)
    ]
    # Use a single sorted partition so that summation order, and hence the coefficients, are deterministic.
    train_df = (
        band_counts.repartition(1)
        .sortWithinPartitions(*BANDS, "is_rainy")
        .select(
            array_to_vector(expr(f"array({', '.join(one_hot_exprs)})")).alias(
                "features"
            ),
            col("is_rainy").cast("double").alias("label"),
            "rows",
        )
    )
    model = LogisticRegression(
        weightCol="rows", regParam=1e-3, maxIter=30, tol=1e-5
    ).fit(train_df)
    coefficients = iter(model.coefficients.toArray().tolist())
    logit_terms = [
        lit(list(islice(coefficients, num_bands)))[col(name)]
        for name, num_bands in BANDS.items()
    ]
    return 1 / (1 + exp(-sum(logit_terms, lit(model.intercept))))


def area_under_roc(band_counts: DataFrame, probability: Column) -> DataFrame:
    """Compute ROC AUC from the aggregated ``rows`` counts of a single split."""
    counts_by_score = band_counts.groupBy("split", probability.alias("score")).agg(
        F.sum(col("rows") * col("is_rainy").cast("double")).alias("rainy"),
        F.sum(col("rows") * (~col("is_rainy")).cast("double")).alias("dry"),
    )
    # There is at most one score per band combination, so the window fits in a single task.
    ranked = counts_by_score.withColumn(
        "dry_up_to", F.sum("dry").over(Window.partitionBy("split").orderBy("score"))
    )
    u_statistic = F.sum(col("rainy") * (col("dry_up_to") - col("dry") / 2))
    return ranked.agg(
        F.sum(col("rainy") + col("dry")).alias("test_rows"),
        try_divide(u_statistic, F.sum("rainy") * F.sum("dry")).alias("area_under_roc"),
    )


def rain_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_start: date | None = None,
) -> DataFrame:
    """Predict the rain probability for every observation, including older ones with no weather condition.

    Trains on labelled observations before ``test_start`` (ten days ago by default), evaluates on the
    remaining labelled observations, and records the metrics in ``model_scores``.
    """
    labels = build_rain_labels(
        read_table(spark, data_dir, BRIDGE), read_table(spark, data_dir, DIM_CONDITION)
    )
    in_train_period = in_period(
        "observation_time", None, test_start or today() - timedelta(days=10)
    ).alias("early")
    facts = with_bands(read_table(spark, data_dir, FACT)).select(
        "observation_id", in_train_period, *BANDS
    )
    split = (
        when(col("is_rainy").isNull(), "unlabelled")
        .when(col("early"), "train")
        .otherwise("test")
    )
    examples = materialize(
        facts.join(labels, "observation_id", "left")
        .withColumn("split", split)
        .drop("early")
    )
    labelled = examples.dropna(subset="is_rainy")
    band_counts = materialize(
        labelled.groupBy("split", "is_rainy", *BANDS).agg(count("*").alias("rows"))
    )

    probability = fit_rain_model(band_counts.filter(col("split") == "train"))
    record_scores(
        "rain_classifier",
        area_under_roc(band_counts.filter(col("split") == "test"), probability),
        output_dir,
    )
    return examples.select(
        "observation_id", "is_rainy", "split", probability.alias("rain_probability")
    )
