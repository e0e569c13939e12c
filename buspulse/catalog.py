"""Registry of streaming jobs and batch reports, keyed by CLI subcommand name."""

from buspulse.plans import (
    alarms,
    archive,
    broker_log,
    bunching,
    condition,
    contacts,
    delays,
    energy,
    fleet_list,
    incidents,
    maps,
    models,
    occupancy,
    quality,
    reliability,
    routes,
    tracks,
    trips,
)
from buspulse.streaming.consumers import OffsetJob, RecordLogJob
from buspulse.streaming.counters import RunningSumJob, SlidingCountJob, WordTotalsJob
from buspulse.streaming.dashboard import AlarmFeedJob, AlarmTransitionJob, DashboardJob
from buspulse.streaming.fleet_board import FleetBoardJob
from buspulse.streaming.health import ClosedWindowJob, WindowAlarmJob
from buspulse.streaming.ingest import (
    ChattyPlatesJob,
    EventDedupJob,
    IngestJob,
    RedeliveryMonitor,
)
from buspulse.streaming.lateness import (
    DueWindowAlarmJob,
    LateAwareWindowJob,
    WatermarkInspectorJob,
    WindowFiringJob,
)
from buspulse.streaming.monitor import MonitoredWindowAlarmJob
from buspulse.streaming.short_windows import (
    DueShortWindowJob,
    ShortWindowJob,
    SpeedWindowJob,
)
from buspulse.streaming.storage import (
    AlarmStorageJob,
    StorageJob,
    TelemetryStorageJob,
    WindowStorageJob,
    WindowUpsertJob,
)
from buspulse.streaming.system import FleetSystem, LiveFleetSystem
from buspulse.streaming.tracking import (
    EventContextJob,
    LatestStateJob,
    MinuteBoardJob,
    SilenceAlertJob,
)

STREAM_JOBS = {
    "system": FleetSystem,
    "live-system": LiveFleetSystem,
    "ingest": IngestJob,
    "redelivery-monitor": RedeliveryMonitor,
    "event-dedup": EventDedupJob,
    "chatty-plates": ChattyPlatesJob,
    "window-alarms": WindowAlarmJob,
    "due-window-alarms": DueWindowAlarmJob,
    "monitored-window-alarms": MonitoredWindowAlarmJob,
    "closed-windows": ClosedWindowJob,
    "late-aware-windows": LateAwareWindowJob,
    "window-firings": WindowFiringJob,
    "watermark-inspector": WatermarkInspectorJob,
    "short-windows": ShortWindowJob,
    "due-short-windows": DueShortWindowJob,
    "speed-windows": SpeedWindowJob,
    "storage": StorageJob,
    "telemetry-storage": TelemetryStorageJob,
    "alarm-storage": AlarmStorageJob,
    "window-storage": WindowStorageJob,
    "window-upsert": WindowUpsertJob,
    "dashboard": DashboardJob,
    "fleet-dashboard": FleetBoardJob,
    "alarm-feeds": AlarmFeedJob,
    "alarm-transitions": AlarmTransitionJob,
    "latest-state": LatestStateJob,
    "minute-board": MinuteBoardJob,
    "silence-alerts": SilenceAlertJob,
    "event-context": EventContextJob,
    "record-log": RecordLogJob,
    "offsets": OffsetJob,
    "word-totals": WordTotalsJob,
    "sliding-counts": SlidingCountJob,
    "running-sums": RunningSumJob,
}

_REPORTS = (
    alarms.alarm_episodes,
    alarms.threshold_sweep,
    alarms.window_alarms_backfill,
    alarms.worst_vehicles,
    archive.archive_merge,
    archive.minute_rollup_refresh,
    archive.telemetry_republish,
    broker_log.dashboard_frame_runs,
    broker_log.idle_partitions,
    broker_log.payload_field_census,
    broker_log.payload_quarantine,
    broker_log.telemetry_parse,
    broker_log.topic_copy_check,
    bunching.bus_bunching,
    condition.fleet_health_rollup,
    condition.metric_quantiles,
    condition.status_failure_outlook,
    condition.status_history,
    condition.tyre_leak_trend,
    contacts.contact_country_filter,
    contacts.contact_tel_update,
    contacts.contact_update_by_id,
    delays.fast_bus_clocks,
    delays.ingest_lag_quantiles,
    delays.late_record_drops,
    delays.watermark_trace,
    energy.energy_efficiency,
    energy.fuel_consumption_check,
    energy.refill_detection,
    fleet_list.duplicate_plates,
    fleet_list.powertrain_agreement,
    incidents.alarms_before_critical,
    incidents.critical_event_enrichment,
    incidents.incident_clusters,
    incidents.post_critical_activity,
    incidents.vehicles_near_incident,
    maps.area_conditions_map,
    maps.distinct_vehicles_per_cell,
    maps.slow_zones,
    maps.travel_times_from_hub,
    models.battery_temperature_model,
    models.engine_light_risk,
    models.sensor_anomalies,
    models.vehicle_usage_clusters,
    occupancy.occupancy_by_hour,
    occupancy.occupancy_forecast,
    quality.drift_check,
    quality.range_check,
    quality.sensor_completeness,
    quality.status_step_check,
    quality.stuck_sensors,
    reliability.engine_light_survival,
    reliability.fault_code_report,
    routes.bus_line_stops,
    routes.route_agreement,
    routes.route_discovery,
    tracks.direction_reversals,
    tracks.service_area_exits,
    tracks.track_simplification,
    trips.daily_vehicle_usage,
    trips.passenger_change_cadence,
    trips.telemetry_resample,
    trips.vehicle_trips,
)
REPORTS = {report.__name__.replace("_", "-"): report for report in _REPORTS}
