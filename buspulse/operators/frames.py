"""Group consecutive summaries of the same window into dashboard frames and format them for display."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, when

from buspulse.fleet import DASHBOARD_TOPIC
from buspulse.functions.text import decimal_text
from buspulse.functions.times import ms_to_timestamp, local_time_text
from buspulse.functions.topics import matches_topics
from buspulse.operators.ordered import SlicedOrder
from buspulse.operators.payloads import decode_summaries, is_complete
from buspulse.operators.scans import RunCount, RunNumber, Scan, break_on_change
from buspulse.schemas import SUMMARY_PAYLOAD

# Display text for a true and a false alarm flag.
ALARM_ON, ALARM_OFF = "!!! ALLARME !!!", "Falso"

PARTITION_LOG = SlicedOrder(
    keys=("partition_no",), order=("log_offset", "record_id"), slice_width=2**16
)


def decode_dashboard_summaries(records: DataFrame) -> DataFrame:
    """Decode the JSON objects on the dashboard topic, including incomplete ones, with their partition and offset."""
    decoded = decode_summaries(records.filter(matches_topics(DASHBOARD_TOPIC)))
    return decoded.filter("is_object").select(
        "record_id", "partition_no", "log_offset", *SUMMARY_PAYLOAD.names
    )


def with_frame_numbers(summaries: DataFrame, **scans: Scan) -> DataFrame:
    """Add each summary's ``frame_no`` in its partition, and that partition's ``last_frame_no``."""
    window_change = break_on_change("window_start", "window_end")
    return PARTITION_LOG.scan(
        summaries,
        frame_no=RunNumber(window_change),
        last_frame_no=RunCount(window_change),
        **scans
    )


def format_summary_cells() -> dict[str, Column]:
    """Format a summary as eleven text cells. All cells are empty if the summary is incomplete."""
    cells = {
        "plate_text": col("license_plate"),
        "start_text": local_time_text(ms_to_timestamp(col("window_start"))),
        "end_text": local_time_text(ms_to_timestamp(col("window_end"))),
        "tyre_text": concat(decimal_text(col("avg_tyre_press")), lit(" bar")),
        "engine_text": col("count_engine_stat").cast("string"),
        "brake_text": col("count_brake_stat").cast("string"),
        "battery_text": concat(decimal_text(col("avg_battery_temp")), lit(" °C")),
        "tyre_alarm": _alarm_text("alarm_tyre_press"),
        "engine_alarm": _alarm_text("alarm_engine_stat"),
        "brake_alarm": _alarm_text("alarm_brake_stat"),
        "battery_alarm": _alarm_text("alarm_battery_temp"),
    }
    complete, empty = is_complete(), lit("")
    return {name: coalesce(when(complete, text), empty) for name, text in cells.items()}


def _alarm_text(flag_column: str) -> Column:
    return when(col(flag_column), ALARM_ON).when(~col(flag_column), ALARM_OFF)
