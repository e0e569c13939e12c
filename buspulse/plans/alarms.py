"""Batch jobs for window alarms: backfill, threshold tuning, alarm episodes and vehicle ranking for maintenance."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    length,
    lit,
    regexp_extract,
    rint,
    row_number,
    timestamp_millis,
    when,
    zeroifnull,
)

from buspulse.fleet import STORAGE_TOPIC
from buspulse.functions.times import DAY_MS, utc_date
from buspulse.functions.topics import matches_topics
from buspulse.operators.health import (
    WINDOW_KEY,
    has_alarm,
    explode_alarms,
    extract_reading_stats,
    build_summaries,
    compute_window_measures,
    with_alarms,
)
from buspulse.operators.ordered import SlicedOrder
from buspulse.operators.payloads import ARRIVAL_ORDER, decode_summaries, is_complete
from buspulse.operators.rows import all_of, last_per_key, alias_columns, unpivot_cases
from buspulse.operators.scans import RunningSum, break_on_gap
from buspulse.operators.windows import HEALTH_WINDOWS
from buspulse.sources.folders import resolve_output_folder
from buspulse.sources.outputs import save
from buspulse.sources.tables import read_table
from buspulse.thresholds import ALARMS, DEFAULT_THRESHOLDS, TOLERANCE, Alarm, Thresholds

WORKSHOP_PLACES = 10

# Required string format for each threshold type.
_THRESHOLD_PATTERNS = {float: r"\A[0-9]+\.[0-9]+\z", int: r"\A[0-9]+\z"}

_ALARM_WINDOW_ORDER = SlicedOrder(
    keys=("license_plate", "alarm"), order=("window_start",), slice_width=DAY_MS
)
_WORST_FIRST_ORDER = SlicedOrder(
    keys=("alarm",), order=("health", "is_limit", "set_id"), slice_width=2**16
)
# Much finer than the tolerance used when comparing a measure with its threshold.
_MAX_DECIMALS = 12


def window_alarms_backfill(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Backfill one-minute metrics and alarms into a date-partitioned table. Reruns overwrite the affected dates."""
    windows = build_summaries(
        _load_window_measures(spark, tables), thresholds, "records"
    )
    with_date = windows.withColumn("end_date", utc_date(timestamp_millis("window_end")))
    return save(
        with_date,
        resolve_output_folder(spark, output) / "windows",
        partition_by=["end_date"],
    ).drop("end_date")


def find_invalid_thresholds(threshold_sets: DataFrame) -> DataFrame:
    """Return each invalid threshold with its raw value and error (``wrong_type`` or ``out_of_range``)."""
    error_cols = {
        alarm.name: {
            "typed": col(f"{alarm.name}_limit"),
            "problem": _threshold_error(alarm),
        }
        for alarm in ALARMS
    }
    return unpivot_cases(threshold_sets, "alarm", error_cols, keep=["set_id"]).filter(
        "problem is not null"
    )


def threshold_sweep(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Count the stored windows each valid threshold set would flag, and write errors to ``invalid_limits``.

    Windows are bucketed at the decimal precision of the thresholds, so only a small histogram is shuffled.
    The histogram is sorted together with the thresholds, and one running sum evaluates any number of sets.
    """
    threshold_sets = read_table(spark, tables, "threshold_sets")
    save(
        find_invalid_thresholds(threshold_sets),
        resolve_output_folder(spark, output) / "invalid_limits",
    )
    threshold_sets = threshold_sets.withColumn(
        "valid", all_of(_threshold_error(alarm).isNull() for alarm in ALARMS)
    )
    decimals = [
        length(regexp_extract(f"{alarm.name}_limit", r"\.([0-9]*?)0*\z", 1))
        for alarm in ALARMS
    ]
    max_decimals = (
        threshold_sets.filter("valid")
        .agg(*[zeroifnull(F.max(digits)) for digits in decimals])
        .first()
    )
    scales = {
        alarm: 10 ** min(digits, _MAX_DECIMALS)
        for alarm, digits in zip(ALARMS, max_decimals)
    }

    bucket_cols = {
        alarm.name: {"health": _first_triggered_step(alarm, scale)}
        for alarm, scale in scales.items()
    }
    histogram = (
        unpivot_cases(
            _load_window_measures(spark, tables), "alarm", bucket_cols, keep=[]
        )
        .filter("health is not null")
        .groupBy("alarm", "health")
        .agg(*alias_columns(windows=count("*"), is_limit=lit(False), set_id=lit(0)))
    )
    threshold_cols = {
        alarm.name: {"health": rint(_health_score(alarm, _limit(alarm)) * scale)}
        for alarm, scale in scales.items()
    }
    thresholds = unpivot_cases(
        threshold_sets.filter("valid"), "alarm", threshold_cols, keep=["set_id"]
    )
    combined = histogram.unionByName(
        thresholds.withColumns({"windows": lit(0), "is_limit": lit(True)})
    )

    flagged = _WORST_FIRST_ORDER.scan(combined, flagged=RunningSum("windows")).filter(
        "is_limit"
    )
    counts = [
        expr(
            f"max(flagged) filter (where alarm = '{alarm.name}') as {alarm.name}_windows"
        )
        for alarm in ALARMS
    ]
    return threshold_sets.select("set_id", "valid").join(
        flagged.groupBy("set_id").agg(*counts), "set_id", "left"
    )


def alarm_episodes(
    spark: SparkSession, tables: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per run of consecutive windows in which a bus had the same alarm, with its worst measure."""
    alarms = explode_alarms(
        with_alarms(_load_window_measures(spark, tables), thresholds), keep=WINDOW_KEY
    )
    min_max_inputs = alarms.withColumns(
        {"lowest": col("measure"), "highest": col("measure")}
    )
    gap_break = break_on_gap("window_start", HEALTH_WINDOWS.slide_ms)
    runs = _ALARM_WINDOW_ORDER.runs(
        min_max_inputs, gap_break, lowest=F.min, highest=F.max
    )
    is_low_alarm = col("alarm").isin(
        [alarm.name for alarm in ALARMS if alarm.raised_when_low]
    )
    episode_cols = alias_columns(
        episode_start=timestamp_millis("first"),
        episode_end=timestamp_millis(col("last") + HEALTH_WINDOWS.size_ms),
        windows=col("length"),
        worst=when(is_low_alarm, col("lowest")).otherwise(col("highest")),
    )
    return runs.select("license_plate", "alarm", *episode_cols)


def worst_vehicles(
    spark: SparkSession, tables: str, places: int = WORKSHOP_PLACES
) -> DataFrame:
    """Return the top buses per powertrain by number of alarmed windows, using each window's latest revision."""
    summaries = decode_summaries(
        read_table(spark, tables, "topic_records").filter(matches_topics(STORAGE_TOPIC))
    )
    revisions = summaries.filter(is_complete() & col("type").isNotNull()).select(
        *WINDOW_KEY, *ARRIVAL_ORDER, "type", has_alarm().alias("alarmed")
    )
    # When the rank is filtered by a limit, Spark keeps only the top N rows of each task before the shuffle.
    rank = row_number().over(
        Window.partitionBy("type").orderBy(desc("alarmed_windows"), "license_plate")
    )
    return (
        last_per_key(revisions, WINDOW_KEY, ARRIVAL_ORDER)
        .groupBy("type", "license_plate")
        .agg(*alias_columns(windows=count("*"), alarmed_windows=count_if("alarmed")))
        .filter("alarmed_windows > 0")
        .select(
            "type", rank.alias("place"), "license_plate", "windows", "alarmed_windows"
        )
        .filter(col("place") <= places)
        .withColumn("alarmed_share", col("alarmed_windows") / col("windows"))
    )


def _load_window_measures(spark: SparkSession, tables: str) -> DataFrame:
    return compute_window_measures(
        extract_reading_stats(read_table(spark, tables, "readings"))
    )


def _limit(alarm: Alarm) -> Column:
    return col(f"{alarm.name}_limit").try_cast("double")


def _threshold_error(alarm: Alarm) -> Column:
    low, high = alarm.limit_bounds
    is_well_formed = coalesce(
        col(f"{alarm.name}_limit").rlike(_THRESHOLD_PATTERNS[alarm.limit_type]),
        lit(False),
    )
    return when(~is_well_formed, "wrong_type").when(
        (_limit(alarm) <= low) | (_limit(alarm) >= high), "out_of_range"
    )


def _first_triggered_step(alarm: Alarm, scale: int) -> Column:
    """Return the lowest threshold health score that would flag a window, in steps of ``1 / scale``."""
    return ceil((_health_score(alarm, col(alarm.measure)) - TOLERANCE) * scale).cast(
        "double"
    )


def _health_score(alarm: Alarm, measure: Column) -> Column:
    """Normalize the sign of a measure so that lower values are always worse."""
    return (measure if alarm.raised_when_low else -measure).cast("double")
