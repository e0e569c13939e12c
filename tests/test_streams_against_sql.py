"""Test that streaming jobs match the reference SQL over the full table, even after stops, crashes and restarts."""

import pytest

from buspulse.plans import delays_sql
from buspulse.sources.tables import read_table
from buspulse.streaming import (
    consumers,
    consumers_sql,
    counters,
    counters_sql,
    dashboard,
    dashboard_sql,
    fleet_board,
    health,
    health_sql,
    ingest,
    ingest_sql,
    lateness,
    lateness_sql,
    short_windows,
    short_windows_sql,
    storage,
    storage_sql,
    tracking,
    tracking_sql,
)
from tests.comparing import assert_matches_sql
from tests.restarting import run_with_crash

UNBOUNDED_DELAY_CASES = {
    consumers.OffsetJob: consumers_sql.CONSUMER_OFFSETS_SQL,
    counters.RunningSumJob: counters_sql.CONTACT_RUNNING_SUM_SQL,
    counters.SlidingCountJob: counters_sql.SLIDING_EVENT_COUNT_SQL,
    dashboard.AlarmFeedJob: dashboard_sql.ALARM_FEEDS_SQL,
    dashboard.AlarmTransitionJob: dashboard_sql.ALARM_TRANSITIONS_SQL,
    fleet_board.FleetBoardJob: dashboard_sql.FLEET_WIDE_DASHBOARD_SQL,
    lateness.DueWindowAlarmJob: lateness_sql.DUE_WINDOW_ALARMS_SQL,
    lateness.LateAwareWindowJob: lateness_sql.LATE_AWARE_WINDOWS_SQL,
    lateness.WatermarkInspectorJob: delays_sql.WATERMARK_TRACE_SQL,
    lateness.WindowFiringJob: lateness_sql.WINDOW_FIRINGS_SQL,
    short_windows.DueShortWindowJob: short_windows_sql.DUE_SHORT_WINDOW_FEEDS_SQL,
    storage.StorageJob: storage_sql.STORED_DOCUMENTS_SQL,
    storage.WindowUpsertJob: storage_sql.CURRENT_WINDOWS_SQL,
    tracking.LatestStateJob: tracking_sql.VEHICLE_LATEST_STATE_SQL,
    tracking.MinuteBoardJob: tracking_sql.FLEET_MINUTE_BOARD_SQL,
    tracking.SilenceAlertJob: tracking_sql.SILENT_VEHICLE_ALERTS_SQL,
}
BOUNDED_DELAY_CASES = {
    health.ClosedWindowJob: health_sql.CLOSED_WINDOWS_SQL,
    health.WindowAlarmJob: health_sql.WINDOW_ALARMS_SQL,
    ingest.EventDedupJob: ingest_sql.MESSAGE_DEDUP_SQL,
    short_windows.ShortWindowJob: short_windows_sql.SHORT_WINDOW_FILTERS_SQL,
    short_windows.SpeedWindowJob: short_windows_sql.SPEED_WINDOWS_SQL,
    tracking.EventContextJob: tracking_sql.CRITICAL_EVENT_CONTEXT_SQL,
}
SINGLE_BACKLOG_CASES = {
    consumers.record_metadata_log: consumers_sql.RECORD_METADATA_LOG_SQL,
    counters.contact_running_sum: counters_sql.CONTACT_RUNNING_SUM_SQL,
    counters.json_row_roundtrip: counters_sql.JSON_ROW_ROUNDTRIP_SQL,
    counters.sliding_event_count: counters_sql.SLIDING_EVENT_COUNT_SQL,
    counters.streaming_word_count: counters_sql.WORD_TOTALS_SQL,
    dashboard.alarm_feeds: dashboard_sql.ALARM_FEEDS_SQL,
    dashboard.alarm_transitions: dashboard_sql.ALARM_TRANSITIONS_SQL,
    dashboard.live_dashboard: dashboard_sql.LIVE_DASHBOARD_SQL,
    health.closed_window_archive: health_sql.CLOSED_WINDOWS_SQL,
    health.edge_window_alarms: health_sql.WINDOW_ALARMS_SQL,
    ingest.message_dedup_stream: ingest_sql.MESSAGE_DEDUP_SQL,
    lateness.due_window_alarms: lateness_sql.DUE_WINDOW_ALARMS_SQL,
    lateness.late_aware_windows: lateness_sql.LATE_AWARE_WINDOWS_SQL,
    lateness.window_firings: lateness_sql.WINDOW_FIRINGS_SQL,
    short_windows.short_window_filters: short_windows_sql.SHORT_WINDOW_FILTERS_SQL,
    short_windows.speed_window_stream: short_windows_sql.SPEED_WINDOWS_SQL,
    storage.storage_bridge: storage_sql.STORED_DOCUMENTS_SQL,
    storage.store_alarm_documents: storage_sql.ALARM_DOCUMENTS_SQL,
    storage.store_telemetry_documents: storage_sql.TELEMETRY_DOCUMENTS_SQL,
    storage.store_window_documents: storage_sql.WINDOW_DOCUMENTS_SQL,
    storage.window_result_upsert: storage_sql.CURRENT_WINDOWS_SQL,
    tracking.critical_event_context: tracking_sql.CRITICAL_EVENT_CONTEXT_SQL,
    tracking.fleet_minute_board: tracking_sql.FLEET_MINUTE_BOARD_SQL,
    tracking.silent_vehicle_alerts: tracking_sql.SILENT_VEHICLE_ALERTS_SQL,
    tracking.vehicle_latest_state: tracking_sql.VEHICLE_LATEST_STATE_SQL,
}


def name_of(job) -> str:
    return job.__name__


@pytest.mark.parametrize("job_class", UNBOUNDED_DELAY_CASES, ids=name_of)
def test_result_is_independent_of_batching(workspace, tables, job_class):
    assert_matches_sql(
        run_with_crash(job_class, workspace, tables).result(),
        tables,
        UNBOUNDED_DELAY_CASES[job_class],
    )


@pytest.mark.parametrize("job_class", BOUNDED_DELAY_CASES, ids=name_of)
def test_result_is_independent_of_batching_within_allowed_lateness(
    workspace, punctual_tables, job_class
):
    job = run_with_crash(job_class, workspace, punctual_tables)
    assert_matches_sql(job.result(), punctual_tables, BOUNDED_DELAY_CASES[job_class])


@pytest.mark.parametrize("query", SINGLE_BACKLOG_CASES, ids=name_of)
def test_backlog_matches_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), tables, SINGLE_BACKLOG_CASES[query])


def test_dashboard_recovers_open_frames_after_restart(workspace, tables):
    job = run_with_crash(
        dashboard.DashboardJob, workspace, tables, order=["log_offset"]
    )
    assert_matches_sql(job.result(), tables, dashboard_sql.LIVE_DASHBOARD_SQL)


def test_word_totals_are_recovered_after_restart(spark, workspace, tables):
    job = run_with_crash(
        counters.WordTotalsJob,
        workspace,
        tables,
        dictionary=read_table(spark, tables, "word_list"),
    )
    assert_matches_sql(job.result(), tables, counters_sql.WORD_TOTALS_SQL)
