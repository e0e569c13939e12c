"""Test batch reports that have no SQL equivalent against plain Python implementations or their error bounds."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby, pairwise
from operator import itemgetter
from statistics import mean

import pytest

from buspulse.fleet import STATUS_SCALE
from buspulse.operators.history import get_distinct_gps_fixes
from buspulse.operators.history_sql import (
    AFTER_PAUSE,
    GPS_FIXES,
    READINGS,
    STATUS_TRANSITIONS,
    with_runs,
)
from buspulse.operators.payloads_sql import TELEMETRY
from buspulse.operators.simplify import simplify_tracks
from buspulse.plans import (
    archive,
    broker_log,
    condition,
    contacts,
    delays,
    maps,
    tracks,
)
from buspulse.plans.words import count_words_in_files
from buspulse.sources.outputs import AppendTable
from buspulse.sources.tables import read_table
from tests import brute_force
from tests.comparing import (
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
    read_table_rows,
)


def load_tracks(tables: str) -> list[list[dict]]:
    fixes = fetch_sql_rows(
        tables,
        f"FROM {with_runs(GPS_FIXES, 'license_plate', AFTER_PAUSE)} ORDER BY license_plate, us",
    )
    return [
        list(track)
        for _, track in groupby(fixes, key=itemgetter("license_plate", "run"))
    ]


def is_approx_quantile(estimate: float, values: list, quantile: float) -> bool:
    values, tolerance = sorted(values), 0.001 * len(values) + 1
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    )


def test_tel_update_preserves_other_fields_and_quarantines_invalid_contacts(
    spark, tables, workspace
):
    def collect_parsed_rows(df) -> list[dict]:
        return sorted(
            (row | {"info": json.loads(row["info"])} for row in collect_rows(df)),
            key=itemgetter("seq_no"),
        )

    expected, invalid_seq_nos = [], []
    for contact in sorted(
        read_table_rows(tables, "contacts"), key=itemgetter("seq_no")
    ):
        info = brute_force.parse_json_object(contact["info"]) or {}
        if type(info.get("tel")) is int and abs(info["tel"]) < 10**10:
            expected.append(
                contact
                | {"tel": info["tel"] + 1, "info": info | {"tel": info["tel"] + 1}}
            )
        else:
            invalid_seq_nos.append(contact["seq_no"])

    assert (
        collect_parsed_rows(
            contacts.contact_tel_update(spark, tables, workspace.output.path)
        )
        == expected
    )
    assert (
        sorted(
            row.seq_no
            for row in AppendTable(workspace.output / "quarantine").read().collect()
        )
        == invalid_seq_nos
    )
    assert collect_parsed_rows(contacts.contact_update_by_id(spark, tables)) == [
        row for row in expected if row["contact_id"] == 1
    ]


def test_republished_payloads_round_trip_to_readings(spark, tables):
    def drop_nulls(value):
        return (
            {k: drop_nulls(v) for k, v in value.items() if v is not None}
            if isinstance(value, dict)
            else value
        )

    published = {
        row["reading_id"]: row
        for row in collect_rows(archive.telemetry_republish(spark, tables))
    }
    readings = fetch_sql_rows(
        tables, f"FROM {READINGS} WHERE license_plate IS NOT NULL"
    )
    assert len(published) == len(readings)
    for reading in readings:
        message = published[reading["reading_id"]]
        fields = json.loads(message["payload"])
        assert round(fields.pop("timestamp") * 1e6) == reading["us"]
        assert fields == drop_nulls(
            {
                "license_plate": reading["license_plate"],
                "collected_metrics": reading["m"],
            }
        )
        assert (
            message["topic"] == f"fleet.processing.autobus.data.{reading['powertrain']}"
        )
        assert message["content_encoding"] == "JSON"


def test_payload_field_profile_matches_brute_force(spark, tables):
    def iter_fields(node: dict, prefix: str = ""):
        for name, value in node.items():
            json_types = {
                dict: "object",
                list: "array",
                str: "string",
                bool: "boolean",
                type(None): "null",
            }
            yield prefix + name, json_types.get(type(value), "number")
            if isinstance(value, dict):
                yield from iter_fields(value, f"{prefix}{name}.")

    times_by_field = defaultdict(list)
    for record in read_table_rows(tables, "topic_records"):
        for field in set(
            iter_fields(brute_force.parse_json_object(record["payload"]) or {})
        ):
            times_by_field[record["topic"], *field].append(record["broker_time"])
    expected = [
        dict(
            topic=topic,
            path=path,
            json_type=json_type,
            records=len(times),
            first_seen=min(times),
            last_seen=max(times),
        )
        for (topic, path, json_type), times in times_by_field.items()
    ]
    assert_same_rows(broker_log.payload_field_census(spark, tables), expected)


def test_word_count_reads_and_writes_text_files(spark, tmp_path):
    texts = {
        "a.txt": 'To be, or "not" to be\r\n\n',
        "b.txt": "be\tcafé \x1c café\\ , be,",
    }
    (tmp_path / "texts").mkdir()
    for name, text in texts.items():
        (tmp_path / "texts" / name).write_text(text, encoding="utf-8")

    counts_df = count_words_in_files(
        spark, str(tmp_path / "texts"), str(tmp_path / "counts")
    )
    assert dict(counts_df.collect()) == Counter(" ".join(texts.values()).split())
    assert "be,\t2\n" in "".join(
        part.read_text(encoding="utf-8")
        for part in (tmp_path / "counts").glob("part-*")
    )


def test_metric_quantiles_are_within_rank_error_bounds(spark, tables):
    values = defaultdict(list)
    for reading in fetch_sql_rows(tables, f"FROM {READINGS}"):
        for metric in ("speed", "tyre_pressure", "battery_temperature"):
            if reading[metric] is not None:
                values[reading["powertrain"], metric].append(reading[metric])

    rows = {
        (row["powertrain"], row["metric"]): row
        for row in collect_rows(condition.metric_quantiles(spark, tables))
    }
    assert {key: row["value_count"] for key, row in rows.items()} == {
        key: len(samples) for key, samples in values.items()
    }
    for key, row in rows.items():
        assert all(
            is_approx_quantile(row[f"p{percentile:02}"], values[key], percentile / 100)
            for percentile in (1, 50, 95, 99)
        )


def test_lag_quantiles_are_within_rank_error_bounds(spark, tables):
    lags = defaultdict(list)
    records = fetch_sql_rows(
        tables,
        f"SELECT topic, broker_time, epoch_ms(broker_time) - event_ms AS lag FROM {TELEMETRY}",
    )
    for record in records:
        lags[
            record["topic"],
            record["broker_time"].replace(minute=0, second=0, microsecond=0),
        ].append(record["lag"])

    rows = {
        (row["topic"], row["hour_start"]): row
        for row in collect_rows(delays.ingest_lag_quantiles(spark, tables))
    }
    assert rows.keys() == lags.keys()
    for key, row in rows.items():
        expected_counts = [
            sum(lag > threshold for lag in lags[key])
            for threshold in (-math.inf, 15_000, 105_000)
        ]
        assert [row["records"], row["over_15s"], row["over_105s"]] == expected_counts
        assert is_approx_quantile(row["p50_ms"], lags[key], 0.5) and is_approx_quantile(
            row["p99_ms"], lags[key], 0.99
        )


def test_approx_distinct_vehicles_per_cell_are_within_tolerance(
    spark, awkward_and_sample
):
    tables = awkward_and_sample
    plates = defaultdict(list)
    for fix in fetch_sql_rows(
        tables, f"FROM {READINGS} WHERE is_fix AND license_plate IS NOT NULL"
    ):
        cell = math.floor(fix["latitude"] * 100), math.floor(fix["longitude"] * 100)
        plates[*cell, fix["reading_time"].date()].append(fix["license_plate"])

    rows = maps.distinct_vehicles_per_cell(spark, tables).collect()
    assert {row[:3]: row.fixes for row in rows} == {
        key: len(cell_plates) for key, cell_plates in plates.items()
    }
    for y, x, day, _, buses_day, buses_week in rows:
        weekly_plates = {
            plate
            for days_ago in range(7)
            for plate in plates.get((y, x, day - timedelta(days_ago)), [])
        }
        assert buses_day == pytest.approx(len(set(plates[y, x, day])), rel=0.05, abs=1)
        assert buses_week == pytest.approx(len(weekly_plates), rel=0.05, abs=1)


def test_failure_outlook_matches_markov_chain_iteration(spark, tables):
    transitions = fetch_sql_rows(
        tables, f"SELECT component, status_before, status FROM {STATUS_TRANSITIONS}"
    )
    transition_counts = Counter(tuple(row.values()) for row in transitions)
    expected = []
    for component in ("engine", "brake"):
        totals = {
            status: sum(
                transition_counts[component, status, target] for target in STATUS_SCALE
            )
            for status in STATUS_SCALE
        }
        failure_probs = {
            status: float(status in ("pessimo", "mediocre")) for status in STATUS_SCALE
        }
        for _ in range(120):
            failure_probs |= {
                status: sum(
                    transition_counts[component, status, target] * failure_probs[target]
                    for target in STATUS_SCALE
                )
                / totals[status]
                for status in STATUS_SCALE[2:]
                if totals[status]
            }
        expected += [
            dict(
                component=component,
                status=status,
                transitions=totals[status],
                failure_chance=failure_probs[status],
            )
            for status in STATUS_SCALE
        ]
    assert_same_rows(condition.status_failure_outlook(spark, tables), expected)


def test_travel_times_match_brute_force_shortest_paths(spark, tables):
    def get_cell(fix: dict) -> tuple[int, int]:
        return math.floor(fix["latitude"] * 100), math.floor(fix["longitude"] * 100)

    fix_counts = Counter()
    edge_durations = defaultdict(list)
    for track in load_tracks(tables):
        fix_counts.update(map(get_cell, track))
        for src, dst in pairwise(
            next(visit) for _, visit in groupby(track, key=get_cell)
        ):
            edge_durations[*get_cell(src), *get_cell(dst)].append(
                (dst["us"] - src["us"]) / 1e6
            )
    hub = min(fix_counts, key=lambda cell: (-fix_counts[cell], cell))
    costs = brute_force.compute_shortest_path_costs(
        [(*edge, mean(seconds)) for edge, seconds in edge_durations.items()], hub
    )

    expected = [
        {"cell_y": y, "cell_x": x, "travel_seconds": cost}
        for (y, x), cost in costs.items()
    ]
    assert len(expected) > 3
    assert_same_rows(maps.travel_times_from_hub(spark, tables), expected)


def is_within_interpolation_tolerance(segment: list[dict]) -> bool:
    """Return whether every interior fix is within 25 metres of its time-interpolated position between the endpoints."""
    first, last = segment[0], segment[-1]
    for fix in segment[1:-1]:
        progress = (fix["us"] - first["us"]) / (last["us"] - first["us"])
        expected = [
            first[axis] + progress * (last[axis] - first[axis])
            for axis in ("latitude", "longitude")
        ]
        if (
            brute_force.metres(expected, (fix["latitude"], fix["longitude"]))
            > 25 + 1e-6
        ):
            return False
    return True


def assert_tracks_reconstructable(
    all_tracks: list[list[dict]], retained_ids: set[int]
) -> None:
    for track in all_tracks:
        indices = [
            i for i, fix in enumerate(track) if fix["reading_id"] in retained_ids
        ]
        assert (indices[0], indices[-1]) == (0, len(track) - 1)
        assert all(
            is_within_interpolation_tolerance(track[start : end + 1])
            for start, end in pairwise(indices)
        )


def test_simplified_tracks_are_within_tolerance_and_nearly_minimal(spark, tables):
    retained_ids = {
        row.reading_id for row in tracks.track_simplification(spark, tables).collect()
    }
    assert_tracks_reconstructable(load_tracks(tables), retained_ids)

    optimal_count = 0
    for track in load_tracks(tables):
        min_fixes = [1]
        for end in range(1, len(track)):
            min_fixes.append(
                1
                + min(
                    min_fixes[start]
                    for start in range(end)
                    if is_within_interpolation_tolerance(track[start : end + 1])
                )
            )
        optimal_count += min_fixes[-1]
    assert len(retained_ids) <= 1.5 * optimal_count


def test_tracks_simplified_in_chunks_stay_within_tolerance(spark, tables):
    simplified_df = simplify_tracks(
        get_distinct_gps_fixes(read_table(spark, tables, "readings")),
        25.0,
        piece_rows=7,
    )
    assert_tracks_reconstructable(
        load_tracks(tables), {row.reading_id for row in simplified_df.collect()}
    )
