"""ML models trained on the stored readings. Each model is saved under the output folder and reloaded for scoring."""

import logging
from datetime import UTC, datetime

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    explode,
    lit,
    sequence,
    sqrt,
    timestamp_micros,
    when,
)
from pyspark.sql.types import ArrayType

from buspulse.fleet import STATUS_SCALE
from buspulse.functions.metrics import (
    in_range,
    metric_columns,
    powertrain,
    status_level,
    valid_metric,
)
from buspulse.functions.times import HOUR_US, MINUTE_US, floor_to
from buspulse.operators.history import (
    MAX_PAUSE_US,
    deduplicate_readings,
    filter_with_plate,
    with_trips,
)
from buspulse.operators.moments import (
    is_singular,
    linear_combination,
    moment_aggregates,
    squared_mahalanobis,
    whitening_matrix,
)
from buspulse.operators.rows import all_of, with_optimizer_barrier, alias_columns
from buspulse.schemas import DOUBLE, STRING, struct_of
from buspulse.sources.folders import Location, materialize, resolve_output_folder
from buspulse.sources.outputs import save
from buspulse.sources.tables import create_local_dataframe, read_table

# Train/test split: models are trained on data before this timestamp and evaluated on the rest.
TRAINING_CUTOFF = datetime(2025, 10, 21, tzinfo=UTC)
HOT_BATTERY_MARGIN = 5.0
# 99.9th percentile of the squared Mahalanobis distance for five normally distributed features.
ANOMALY_SCORE_THRESHOLD = 20.5
NUM_USAGE_PROFILES = 4

_LINEAR_MODEL_SCHEMA = struct_of(
    features=ArrayType(STRING), weights=ArrayType(DOUBLE), intercept=DOUBLE
)
_GAUSSIAN_MODEL_SCHEMA = struct_of(
    powertrain=STRING, means=ArrayType(DOUBLE), whitening=ArrayType(ArrayType(DOUBLE))
)
_PROFILE_MODEL_SCHEMA = struct_of(
    features=ArrayType(STRING),
    means=ArrayType(DOUBLE),
    scales=ArrayType(DOUBLE),
    centres=ArrayType(ArrayType(DOUBLE)),
)
_TRIP_FEATURES = ("mean_engine_level", "worst_engine_level", "mean_brake_level")
_BEST_LEVEL = len(STATUS_SCALE) - 1.0
_KMEANS_RESTARTS = 10
_KMEANS_PARTITION_ROWS = 200_000

log = logging.getLogger(__name__)


def report_model_metrics(folder: Location, **metrics: float | None) -> None:
    """Log a model's evaluation metrics and write them to the ``quality`` table."""
    log.info("model quality: %s", metrics)
    save(
        create_local_dataframe(
            folder.spark, metrics.items(), struct_of(figure=STRING, value=DOUBLE)
        ),
        folder / "quality",
    )


def battery_temperature_model(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Compare each bus's battery temperature with the value predicted from ambient temperature, speed and load.

    The model is a least-squares regression. The result is empty if the training data give no unique solution.
    """
    paths = ("environmental.temperature", "speed", "num_psg", "battery_temperature")
    *features, target = metric_cols = metric_columns(*paths)
    readings = filter_with_plate(read_table(spark, tables, "readings")).filter(
        all_of(in_range(path) for path in paths)
    )
    examples = readings.select(
        "license_plate", "reading_time", *alias_columns(**metric_cols)
    )

    model_rows = _fit_least_squares(
        examples.filter(col("reading_time") < cutoff), features, target
    )
    model = save(
        create_local_dataframe(spark, model_rows, _LINEAR_MODEL_SCHEMA),
        resolve_output_folder(spark, output) / "model",
    ).first()
    prediction = linear_combination(*model) if model else lit(None).cast("double")
    aggregates = alias_columns(
        examples=count("*"),
        avg_actual=avg(target),
        avg_expected=avg(prediction),
        rmse=sqrt(avg((col(target) - prediction) ** 2)),
    )
    return (
        examples.filter((col("reading_time") >= cutoff) & prediction.isNotNull())
        .groupBy("license_plate")
        .agg(*aggregates)
        .withColumn(
            "runs_hot", col("avg_actual") - col("avg_expected") > HOT_BATTERY_MARGIN
        )
    )


def sensor_anomalies(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Detect multivariate outliers among in-range readings, using the Mahalanobis distance per powertrain."""
    paths = (
        "speed",
        "tyre_pressure",
        "num_psg",
        "environmental.temperature",
        "environmental.humidity",
    )
    feature_cols = metric_columns(*paths)
    valid_readings = read_table(spark, tables, "readings").filter(
        all_of(in_range(path) for path in paths)
    )
    readings = valid_readings.select(
        "reading_id",
        "license_plate",
        *alias_columns(powertrain=powertrain(), **feature_cols),
    )

    moments = readings.groupBy("powertrain").agg(
        lit(list(feature_cols)).alias("features"),
        *moment_aggregates(list(feature_cols)),
    )
    model_rows = [
        (model.powertrain, model.means, whitening_matrix(np.array(model.covariances)))
        for model in save(
            moments, resolve_output_folder(spark, output) / "model"
        ).collect()
        if not is_singular(np.array(model.covariances))
    ]
    score = with_optimizer_barrier(squared_mahalanobis(list(feature_cols)))
    return (
        # Safe to broadcast: there are three powertrains, so at most three rows.
        readings.join(
            broadcast(
                create_local_dataframe(spark, model_rows, _GAUSSIAN_MODEL_SCHEMA)
            ),
            "powertrain",
        )
        .select("reading_id", "license_plate", "powertrain", score.alias("score"))
        .filter(col("score") > ANOMALY_SCORE_THRESHOLD)
    )


def engine_light_risk(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the engine light probability of each trip starting at or after ``cutoff``, using its first minute.

    The model is a logistic regression. Its ROC AUC is written to the ``quality`` table.
    """
    folder = resolve_output_folder(spark, output)
    readings = read_table(spark, tables, "readings")
    events = read_table(spark, tables, "critical_events")
    trips = materialize(build_labelled_trips(readings, events))
    model_row = _fit_logistic_regression(trips.filter(col("trip_start") < cutoff))
    model = save(
        create_local_dataframe(spark, [model_row], _LINEAR_MODEL_SCHEMA),
        folder / "model",
    ).first()

    risk = (1 / (1 + exp(-linear_combination(*model)))).alias("risk")
    predictions = trips.filter(col("trip_start") >= cutoff).select(
        "license_plate", "trip_start", "label", risk
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", metricName="areaUnderROC"
    )
    report_model_metrics(
        folder,
        area_under_roc=evaluator.evaluate(
            predictions.withColumn("label", col("label").cast("double"))
        ),
    )
    return predictions


def build_labelled_trips(readings: DataFrame, critical_events: DataFrame) -> DataFrame:
    """Return one row per trip with its first-minute features and a ``label`` that is true if the engine light came on."""
    history = deduplicate_readings(
        readings, engine=status_level("engine"), brake=status_level("brake")
    ).drop("reading_id")
    in_first_minute = col("time_us") < col("trip_start_us") + MINUTE_US
    engine_level = when(in_first_minute, col("engine"))
    brake_level = when(in_first_minute, col("brake"))
    features = [
        coalesce(feature, lit(_BEST_LEVEL / 2)).alias(name)
        for name, feature in zip(
            _TRIP_FEATURES,
            (avg(engine_level), F.min(engine_level), avg(brake_level)),
            strict=True,
        )
    ]
    label_window_end = (F.max("time_us") + MAX_PAUSE_US).alias("until_us")
    trips = (
        with_trips(history)
        .groupBy("license_plate", "trip_start_us")
        .agg(label_window_end, *features)
    )

    # Bucket the range join by hour, so each event is only compared with the few trips in the same hour.
    hour_buckets = sequence(
        floor_to(col("trip_start_us"), HOUR_US), "until_us", lit(HOUR_US)
    )
    engine_light_events = critical_events.filter(
        "event_type = 'enginelight'"
    ).selectExpr("license_plate as light_plate", "unix_micros(event_time) as light_us")
    join_condition = (
        (col("license_plate") == col("light_plate"))
        & (col("hour") == floor_to(col("light_us"), HOUR_US))
        & col("light_us").between(col("trip_start_us"), col("until_us"))
    )
    return (
        trips.withColumn("hour", explode(hour_buckets))
        .join(engine_light_events.distinct(), join_condition, "left")
        .groupBy(
            "license_plate",
            timestamp_micros("trip_start_us").alias("trip_start"),
            *_TRIP_FEATURES,
        )
        .agg((count("light_us") > 0).alias("label"))
    )


def vehicle_usage_clusters(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    profiles: int = NUM_USAGE_PROFILES,
) -> DataFrame:
    """Return each bus's mean speed, load and tyre pressure, with a k-means ``cluster`` fitted on the standardised means."""
    feature_aggregates = {
        f"avg_{name}": avg(valid_metric(name))
        for name in ("speed", "num_psg", "tyre_pressure")
    }
    bus_averages = (
        filter_with_plate(read_table(spark, tables, "readings"))
        .groupBy("license_plate")
        .agg(*alias_columns(**feature_aggregates))
    )
    buses = materialize(bus_averages.dropna())
    model_rows = _fit_kmeans(buses, list(feature_aggregates), profiles)
    model = save(
        create_local_dataframe(spark, model_rows, _PROFILE_MODEL_SCHEMA),
        resolve_output_folder(spark, output) / "model",
    ).first()
    return buses.withColumn(
        "cluster", (_nearest_centroid(model) if model else lit(None)).cast("int")
    )


def _fit_least_squares(
    examples: DataFrame, features: list[str], target: str
) -> list[tuple]:
    """Fit ordinary least squares and return one model row, or an empty list if there is no unique solution."""
    moments = examples.agg(*moment_aggregates([*features, target])).first()
    means = np.array(moments.means, dtype=float)
    covariances = np.array(moments.covariances, dtype=float)
    if is_singular(covariances[:-1, :-1]):
        return []
    weights = np.linalg.solve(covariances[:-1, :-1], covariances[:-1, -1])
    return [(features, weights.tolist(), float(means[-1] - weights @ means[:-1]))]


def _fit_logistic_regression(trips: DataFrame) -> tuple:
    """Fit a logistic regression with a weak prior of two synthetic trips: a bad engine with a light, a good one without.

    The prior keeps the fit finite for a new fleet that has no engine light events yet.
    """
    schema = struct_of(**dict.fromkeys(("label", *_TRIP_FEATURES), DOUBLE))
    prior_rows = [
        (1.0, 0.0, 0.0, _BEST_LEVEL / 2),
        (0.0, _BEST_LEVEL, _BEST_LEVEL, _BEST_LEVEL / 2),
    ]
    observed = trips.select(col("label").cast("double"), *_TRIP_FEATURES)
    examples = observed.unionByName(
        create_local_dataframe(trips.sparkSession, prior_rows, schema)
    )
    training_df = examples.select(
        "label", array_to_vector(array(*_TRIP_FEATURES)).alias("features")
    )
    model = LogisticRegression(family="binomial", regParam=0.01).fit(training_df)
    return _TRIP_FEATURES, model.coefficients.toArray().tolist(), model.intercept


def _fit_kmeans(buses: DataFrame, features: list[str], profiles: int) -> list[tuple]:
    """Fit k-means and return one row of scaling parameters and centroids, or an empty list if there are no buses."""
    stats = buses.agg(count("*").alias("buses"), *moment_aggregates(features)).first()
    if not stats.buses:
        return []
    stddevs = np.sqrt(np.diag(stats.covariances))
    scales = [1 / stddev if stddev > 1e-9 else 0.0 for stddev in stddevs.tolist()]
    scaled_features = array(*_standardise_features(features, stats.means, scales))
    # K-means initialisation samples by row position, so partitioning and row order must be deterministic.
    training_df = (
        buses.repartition(stats.buses // _KMEANS_PARTITION_ROWS + 2, "license_plate")
        .sortWithinPartitions("license_plate")
        .select(array_to_vector(scaled_features).alias("features"))
    )
    for seed in range(_KMEANS_RESTARTS):
        model = KMeans(k=profiles, seed=seed, initSteps=3, maxIter=300, tol=1e-4).fit(
            training_df
        )
        num_nonempty_clusters = np.count_nonzero(model.summary.clusterSizes)
        if (
            num_nonempty_clusters == profiles
            or num_nonempty_clusters >= buses.select(scaled_features).distinct().count()
        ):
            break
    return [
        (
            features,
            stats.means,
            scales,
            sorted(centroid.tolist() for centroid in model.clusterCenters()),
        )
    ]


def _standardise_features(
    features: list[str], means: list[float], scales: list[float]
) -> list[Column]:
    """Standardise the features, rounding to nine decimals because further digits depend on summation order."""
    return [
        F.round((col(name) - mean) * scale, 9)
        for name, mean, scale in zip(features, means, scales, strict=True)
    ]


def _nearest_centroid(model: Row) -> Column:
    scaled_features = _standardise_features(model.features, model.means, model.scales)
    distances = array(
        *[
            sum((a - b) ** 2 for a, b in zip(scaled_features, centroid, strict=True))
            for centroid in model.centres
        ]
    )
    return array_position(distances, array_min(distances)) - 1
