"""Tests for the ML models, using NumPy references, holdout data and a synthetic network of known bus lines."""

import random
from datetime import timedelta
from statistics import mean

import numpy as np
import pytest

from buspulse.operators.history_sql import (
    EVENTS,
    READINGS,
    STATUS_SCALE_SQL,
    TRIP_READINGS,
)
from buspulse.plans import models, occupancy, routes
from buspulse.plans.models import TRAINING_CUTOFF
from buspulse.sources.outputs import SnapshotTable
from tests import brute_force
from tests.awkward import write_table
from tests.comparing import assert_same_rows, collect_rows, fetch_sql_rows

VALID_RANGE_FILTER = "speed BETWEEN 0 AND 100 AND num_psg BETWEEN 0 AND 75 AND temperature BETWEEN -5 AND 30"


def build_feature_matrix(rows: list[dict], *columns: str) -> np.ndarray:
    return np.array([[row[column] for column in columns] for row in rows], dtype=float)


def read_quality_metrics(workspace) -> dict:
    return dict(SnapshotTable(workspace.output / "quality").read().collect())


def area_under_roc(scores: list[float], labels: list[bool]) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_battery_model_matches_least_squares_fit(spark, tables):
    examples = fetch_sql_rows(
        tables,
        f"""SELECT *, 1 AS constant FROM {READINGS}
            WHERE license_plate IS NOT NULL AND battery_temperature BETWEEN 5 AND 55 AND {VALID_RANGE_FILTER}""",
    )
    features = build_feature_matrix(
        examples, "constant", "temperature", "speed", "num_psg"
    )
    actual = build_feature_matrix(examples, "battery_temperature")[:, 0]
    train_mask = np.array([row["reading_time"] < TRAINING_CUTOFF for row in examples])
    predicted = features @ np.linalg.lstsq(features[train_mask], actual[train_mask])[0]

    plates = np.array([row["license_plate"] for row in examples], dtype=object)
    expected = []
    for plate in set(plates[~train_mask]):
        holdout_mask = (plates == plate) & ~train_mask
        residuals = actual[holdout_mask] - predicted[holdout_mask]
        metrics = {
            "avg_actual": actual[holdout_mask].mean(),
            "avg_expected": predicted[holdout_mask].mean(),
        }
        metrics["rmse"] = (residuals**2).mean() ** 0.5
        expected.append(
            {
                "license_plate": plate,
                "examples": len(residuals),
                "runs_hot": bool(residuals.mean() > 5),
                **metrics,
            }
        )
    assert expected
    assert_same_rows(models.battery_temperature_model(spark, tables), expected)


def test_models_return_no_rows_for_collinear_features(spark, tmp_path):
    def make_reading(reading_id: int) -> dict:
        # Speed and passenger count are perfectly collinear, so there is no unique fit.
        metrics = {
            "speed": 0.3 * (reading_id % 7),
            "num_psg": reading_id % 7,
            "tyre_pressure": 2 + reading_id % 5 / 3,
        }
        metrics["environmental"] = {
            "temperature": float(reading_id % 11),
            "humidity": 99.0 if reading_id == 5 else reading_id % 3,
        }
        metrics["electric"] = {"battery_temperature": 20.0 + reading_id % 13}
        time = TRAINING_CUTOFF + timedelta(hours=reading_id - 50)
        return {
            "reading_id": reading_id,
            "license_plate": "A",
            "reading_time": time,
            "collected_metrics": metrics,
        }

    write_table(
        tmp_path, "readings", [make_reading(reading_id) for reading_id in range(100)]
    )
    assert models.battery_temperature_model(spark, str(tmp_path)).isEmpty()
    assert models.sensor_anomalies(spark, str(tmp_path)).isEmpty()


def test_anomalies_exceed_mahalanobis_distance_threshold(spark, awkward_and_sample):
    tables, expected = awkward_and_sample, []
    readings = fetch_sql_rows(
        tables,
        f"FROM {READINGS} WHERE tyre_pressure BETWEEN 1 AND 4.5 AND humidity BETWEEN 0 AND 100 AND {VALID_RANGE_FILTER}",
    )
    for powertrain in {row["powertrain"] for row in readings}:
        group_rows = [row for row in readings if row["powertrain"] == powertrain]
        features = build_feature_matrix(
            group_rows, "speed", "tyre_pressure", "num_psg", "temperature", "humidity"
        )
        centred = features - features.mean(axis=0)
        scores = (centred @ np.linalg.inv(np.cov(features.T, bias=True)) * centred).sum(
            axis=1
        )
        expected += [
            {
                "reading_id": row["reading_id"],
                "license_plate": row["license_plate"],
                "powertrain": powertrain,
                "score": score,
            }
            for row, score in zip(group_rows, scores)
            if score > 20.5
        ]
    assert expected
    assert_same_rows(models.sensor_anomalies(spark, tables), expected)


def load_holdout_trips(tables: str) -> list[dict]:
    """Return labelled trips from the training cutoff on, scored by their negated mean first-minute engine status."""
    return fetch_sql_rows(
        tables,
        f"""SELECT license_plate, trip_start, status_score,
                EXISTS (FROM {EVENTS} e WHERE event_type = 'enginelight' AND e.license_plate = t.license_plate
                        AND us BETWEEN first_us AND last_us + 120000000) AS label
            FROM (SELECT license_plate, min(reading_time) AS trip_start, first_us, max(us) AS last_us,
                      coalesce(avg(1 - list_position({STATUS_SCALE_SQL}, engine_status)) FILTER (us < first_us + 60000000), -3)
                          AS status_score
                  FROM (SELECT *, min(us) OVER (PARTITION BY license_plate, run) AS first_us FROM {TRIP_READINGS})
                  GROUP BY ALL) t
            WHERE trip_start >= '2025-10-21' ORDER BY 1, 2""",
    )


def test_every_holdout_trip_has_label_and_probability(spark, tables):
    scored = collect_rows(models.engine_light_risk(spark, tables))
    assert all(0 <= row.pop("risk") <= 1 for row in scored)
    assert_same_rows(
        scored,
        [
            {name: trip[name] for name in scored[0]}
            for trip in load_holdout_trips(tables)
        ],
    )


def test_engine_light_risk_holdout_auc_is_comparable_to_engine_status_baseline(
    spark, samples, workspace
):
    tables = str(samples / "sf0.1")
    result = models.engine_light_risk(spark, tables, workspace.output.path)
    scored = collect_rows(result.orderBy("license_plate", "trip_start"))
    trips = load_holdout_trips(tables)

    risks = [row.pop("risk") for row in scored]
    baseline = [row.pop("status_score") for row in trips]
    assert scored == trips
    labels = [row["label"] for row in trips]
    assert area_under_roc(risks, labels) >= area_under_roc(baseline, labels) - 0.03
    assert read_quality_metrics(workspace)["area_under_roc"] == pytest.approx(
        area_under_roc(risks, labels), abs=0.005
    )


def test_usage_clustering_is_deterministic_and_converges(spark, awkward_and_sample):
    first_run, second_run = (
        collect_rows(models.vehicle_usage_clusters(spark, awkward_and_sample))
        for _ in range(2)
    )
    assert_same_rows(first_run, second_run)

    points = build_feature_matrix(
        first_run, "avg_speed", "avg_num_psg", "avg_tyre_pressure"
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    clusters = np.array([row["cluster"] for row in first_run])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == clusters
    ).all()


@pytest.mark.parametrize("size", [None, "sf0.1"], ids=["awkward", "sample"])
def test_occupancy_forecast_mae_is_comparable_to_hourly_mean_baseline(
    spark, tables, samples, workspace, size
):
    tables = str(samples / size) if size else tables
    hourly_rows = fetch_sql_rows(
        tables,
        f"""SELECT hour_start, avg(aboard) AS actual_load
            FROM (SELECT date_trunc('hour', reading_time) AS hour_start, license_plate, avg(num_psg) AS aboard
                  FROM {READINGS} WHERE license_plate IS NOT NULL AND num_psg BETWEEN 0 AND 75 GROUP BY ALL)
            GROUP BY ALL ORDER BY 1""",
    )
    train_rows = [row for row in hourly_rows if row["hour_start"] < TRAINING_CUTOFF]
    forecasts = collect_rows(
        occupancy.occupancy_forecast(spark, tables, workspace.output.path)
    )

    def predict_baseline_load(row: dict) -> float:
        same_hour_rows = [
            other
            for other in train_rows
            if other["hour_start"].hour == row["hour_start"].hour
        ]
        return mean(other["actual_load"] for other in same_hour_rows or train_rows)

    forecast_mae = mean(
        abs(row.pop("forecast_load") - row["actual_load"]) for row in forecasts
    )
    baseline_mae = mean(
        abs(predict_baseline_load(row) - row["actual_load"]) for row in forecasts
    )
    assert_same_rows(forecasts, hourly_rows[len(train_rows) :])
    assert forecast_mae <= 1.1 * baseline_mae
    assert read_quality_metrics(workspace) == pytest.approx(
        {"forecast_mae": forecast_mae, "baseline_mae": baseline_mae}
    )


def test_route_discovery_separates_crossing_lines_despite_off_route_bus(
    spark, tmp_path
):
    rng, readings = random.Random(9), []
    lines = {
        "north": [(44.6 + 0.005 * step, 11.4) for step in range(-3, 4)],
        "east": [(44.6, 11.4 + 0.007 * step) for step in range(-3, 4)],
    }
    line_by_plate = {
        f"BUS{bus_index}": rng.choice(list(lines)) for bus_index in range(120)
    }
    stops_by_plate = {
        plate: lines[line][rng.randrange(4) :][:4][:: rng.choice([1, -1])]
        for plate, line in line_by_plate.items()
    }
    line_by_plate["STRAY"], stops_by_plate["STRAY"] = (
        "north",
        lines["north"][1:4] + lines["east"][4:5],
    )
    for plate, stops in stops_by_plate.items():
        for stop_index, stop in enumerate(stops):
            # After each stop the bus waits at a traffic light, where the passenger count does not change.
            for step, (offset, speed) in enumerate(
                [(0.0, 0.0), (0.001, 20.0), (0.002, 0.0), (0.003, None)]
            ):
                latitude, longitude = (
                    coord + offset + rng.uniform(-0.00008, 0.00008) for coord in stop
                )
                metrics = {
                    "gps": {"latitude": latitude, "longitude": longitude},
                    "speed": speed,
                    "num_psg": stop_index,
                }
                time = TRAINING_CUTOFF + timedelta(seconds=30 * (4 * stop_index + step))
                readings.append(
                    {
                        "license_plate": plate,
                        "reading_time": time,
                        "collected_metrics": metrics,
                    }
                )
    readings += [
        readings[0],
        readings[1] | {"license_plate": None},
        readings[2] | {"collected_metrics": None},
    ]
    write_table(
        tmp_path,
        "readings",
        [
            reading | {"reading_id": reading_id}
            for reading_id, reading in enumerate(readings)
        ],
    )

    trips = routes.route_discovery(spark, str(tmp_path)).collect()
    assert brute_force.group_by_label(
        (row.license_plate, row.line_id) for row in trips
    ) == brute_force.group_by_label(line_by_plate.items())
    assert {row.stops_served for row in trips} == {4}

    line_names = {row.line_id: line_by_plate[row.license_plate] for row in trips}
    stops = routes.bus_line_stops(spark, str(tmp_path)).collect()
    assert len(stops) == 14
    for stop in stops:
        inferred_position = (stop.latitude, stop.longitude)
        assert (
            min(
                brute_force.metres(inferred_position, true_position)
                for true_position in lines[line_names[stop.line_id]]
            )
            < 15
        )
