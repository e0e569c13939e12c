"""Unit tests for column expressions and threshold validation."""

import json
import random
from datetime import UTC, datetime
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col, lit

from buspulse.functions.geo import distance_m
from buspulse.functions.json_text import decode_json, set_json_field
from buspulse.functions.text import decimal_text, folder_name, words
from buspulse.functions.times import (
    epoch_instant,
    epoch_ms,
    local_date,
    local_hour,
    local_time_text,
    utc_date,
)
from buspulse.functions.topics import target_topics
from buspulse.schemas import DOUBLE, BOOLEAN, INT, STRING, struct_of
from buspulse.thresholds import Thresholds
from tests import brute_force
from tests.comparing import collect_rows


def apply_column_function(spark, column_function, values: list, sql_type: str) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {sql_type}")
    return [
        row["result"]
        for row in collect_rows(
            df.select(column_function(col("value")).alias("result"))
        )
    ]


def test_decode_json_matches_python_on_malformed_input(spark):
    # Fuzz with synthetic documents, corrupted by truncation, insertion or deletion at a random position.
    rng = random.Random(0)
    values = [
        "x",
        "1.5",
        "NaN",
        "",
        3,
        2.5,
        2**40,
        True,
        None,
        [],
        [1, {"n": 1}],
        {},
        {"n": 2},
    ]
    texts = [
        None,
        "{}",
        "{} {}",
        '{"n": NaN}',
        "[{}]",
        '{"s": "a", "s": "b"}',
        '{"n": 1}, "other": 2',
    ]
    texts += [
        '{"n": 1}' + suffix
        for suffix in (
            '],"x":[1',
            '],"closed":true} junk',
            '],"values":[{},{}',
            ",{}]}",
            ",{}",
        )
    ]
    texts += ['{"n": 1, "_frame_mark": "own"}']
    for _ in range(4000):
        inner = rng.choice(
            [{name: rng.choice(values) for name in "sd"}, rng.choice(values)]
        )
        text = json.dumps(
            {
                "s": rng.choice(values),
                "inner": inner,
                **{name: rng.choice(values) for name in "qnbz"},
            }
        )
        position = rng.randrange(len(text) + 1)
        extra_char = rng.choice(["}", "{", '"', ",", "x", "]", "\\", " "])
        head, tail = text[:position], text[position:]
        texts.append(
            rng.choice([text, head, head + extra_char + tail, head + tail[1:]])
        )

    def build_expected_row(text: str | None) -> dict:
        def keep_if_type(value, *types):
            return value if type(value) in types else None

        fields = brute_force.parse_json_object(text)
        get_field = (fields or {}).get
        inner = keep_if_type(get_field("inner"), dict)
        int_value = keep_if_type(get_field("n"), int)
        if inner is not None:
            inner = {
                "s": keep_if_type(inner.get("s"), str),
                "d": keep_if_type(inner.get("d"), int, float),
            }
        return {
            "text": text,
            "is_object": fields is not None,
            "s": keep_if_type(get_field("s"), str),
            "q": brute_force.parse_number(get_field("q")),
            "n": (
                int_value if int_value is not None and abs(int_value) < 2**31 else None
            ),
            "b": keep_if_type(get_field("b"), bool),
            "inner": inner,
        }

    schema = struct_of(
        s=STRING, q=DOUBLE, n=INT, b=BOOLEAN, inner=struct_of(s=STRING, d=DOUBLE)
    )
    decoded_df = decode_json(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        "text",
        schema,
        ["q"],
    )
    mismatches = [
        str(row)
        for row in collect_rows(decoded_df)
        if row != build_expected_row(row["text"])
    ]
    assert not mismatches, "\n".join(mismatches)


def test_set_json_field_preserves_rest_of_document(spark):
    # N is a placeholder for the value of the field being replaced.
    templates = [
        '{"big": 123456789012345678901234567890123456789012345, "tel": N, "far": 1e400}',
        r'{"half": "\ud83d", "tel" :  N, "addr": {"city": "a", "city": "b", "tel": 5}}',
        r'{"note": "\"tel\": 5 {\\", "list": [{"tel": 5}, "tel"], "t\u0065\u006C":N}',
        '{"tel": 5, "tel": N, "hotel": 5, "long": "' + r"\n" * 50_000 + '"}',
    ]
    before, after = (
        [template.replace("N", number) for template in templates]
        for number in ("-7", "2147483648")
    )
    assert (
        apply_column_function(
            spark,
            lambda text: set_json_field(text, "tel", lit(2**31)),
            before,
            "string",
        )
        == after
    )


def test_epoch_ms_accepts_seconds_and_milliseconds(spark):
    timestamps = [
        1761351498.9509,
        1761351498950.9,
        0.001,
        0.0009,
        -5.0,
        1e14,
        1e14 + 1,
        999_999_999_999.0,
        1e300,
        None,
    ]
    expected_ms = [
        1761351498950,
        1761351498950,
        1,
        None,
        None,
        10**14,
        None,
        None,
        None,
        None,
    ]
    assert apply_column_function(spark, epoch_ms, timestamps, "double") == expected_ms


def test_epoch_instant_rounds_to_nearest_microsecond(spark):
    rng = random.Random(1)
    timestamps = [rng.uniform(1.7e9, 1.8e9) for _ in range(2000)]
    expected = [datetime.fromtimestamp(timestamp, UTC) for timestamp in timestamps]
    assert apply_column_function(
        spark, epoch_instant, [*timestamps, 1e300], "double"
    ) == [*expected, None]


def test_date_and_time_fields_around_dst_transitions(spark):
    days = [(2025, 3, 9), (2025, 3, 30), (2025, 10, 26), (1969, 12, 31)]
    instants = [
        datetime(*day, hour, 59, 55, tzinfo=UTC)
        for day in days
        for hour in (0, 1, 2, 22, 23)
    ]
    instants += [instant.replace(microsecond=50_000) for instant in instants]
    local_times = [instant.astimezone(ZoneInfo("Europe/Rome")) for instant in instants]
    assert apply_column_function(spark, local_time_text, instants, "timestamp") == [
        str(time) for time in local_times
    ]
    assert apply_column_function(spark, local_date, instants, "timestamp") == [
        time.date() for time in local_times
    ]
    assert apply_column_function(spark, local_hour, instants, "timestamp") == [
        time.hour for time in local_times
    ]
    assert apply_column_function(spark, utc_date, instants, "timestamp") == [
        instant.date() for instant in instants
    ]


def test_inbound_topics_are_routed_to_target_topics(spark):
    routes = {
        "fleet/telemetry/autobus/hybrid": [
            "fleet.telemetry.autobus.hybrid",
            "fleet.processing.autobus.data.hybrid",
        ],
        "fleet/alarm/autobus/enginelight": ["fleet.alarm.autobus.enginelight"],
        "fleet/Alarm/": ["fleet.Alarm.", "fleet.Alarm.data."],
        "telemetry": ["telemetry", "data.processing"],
    }
    assert apply_column_function(spark, target_topics, list(routes), "string") == list(
        routes.values()
    )


def test_word_tokenization_matches_python_split(spark):
    line = "a".join(chr(code_point) for code_point in range(0x3100)) + " end."
    assert apply_column_function(spark, words, [line, "", " \t"], "string") == [
        line.split(),
        [],
        [],
    ]


def test_decimal_text_avoids_scientific_notation(spark):
    expected_by_value = {
        2.0: "2.0",
        31.125: "31.125",
        0.0005: "0.0005",
        -12345678.9: "-12345678.9",
    }
    expected_by_value[0.1 + 0.2] = "0.30000000000000004"
    assert apply_column_function(
        spark, decimal_text, list(expected_by_value), "double"
    ) == list(expected_by_value.values())


def test_unsafe_names_are_hashed_to_distinct_folder_names(spark):
    names = ["fleet.alarm_x-1", "", "a/b", "è", "x" * 500, "line\n"]
    folders = apply_column_function(spark, folder_name, names, "string")
    assert folders[0] == names[0] and len(set(folders)) == len(names)
    assert all(folder.startswith("sha256-") for folder in folders[1:])


def test_distance_matches_reference_implementation(spark):
    pairs = [
        ((44.5, 11.3), (44.5, 11.3)),
        ((44.5, 11.3), (44.6, 11.5)),
        ((0.0, 179.999), (0.0, -179.999)),
    ]
    point_type = "struct<latitude: double, longitude: double>"
    distances = apply_column_function(
        spark,
        lambda pair: distance_m(pair["a"], pair["b"]),
        pairs,
        f"struct<a: {point_type}, b: {point_type}>",
    )
    assert distances == pytest.approx([brute_force.metres(*pair) for pair in pairs])


@pytest.mark.parametrize(
    "limits", [{"tyre": 2}, {"battery": "45.0"}, {"engine": 12.0}, {"brake": True}]
)
def test_thresholds_reject_invalid_types(limits):
    with pytest.raises(TypeError):
        Thresholds(**limits)


@pytest.mark.parametrize(
    "limits",
    [
        {"tyre": 1.0},
        {"tyre": 4.5},
        {"battery": 55.0},
        {"engine": 0},
        {"tyre": float("nan")},
    ],
)
def test_thresholds_reject_out_of_range_values(limits):
    with pytest.raises(ValueError):
        Thresholds(**limits)
