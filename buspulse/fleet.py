"""Fleet domain constants: statuses, powertrains, valid ranges and topic names."""

# Engine and brake statuses as reported by the buses, ordered from worst to best.
STATUS_SCALE = (
    "pessimo",
    "mediocre",
    "cattivo",
    "accettabile",
    "buono",
    "ottimo",
    "eccellente",
)
# Failing statuses count towards one-minute alarms; the ten-second feeds use the broader set of poor statuses.
FAILING_STATUSES = ("pessimo", "mediocre")
POOR_STATUSES = ("pessimo", "mediocre", "cattivo")

COMPONENTS = ("engine", "brake")
POWERTRAINS = ("termic", "hybrid", "electric")
BATTERY_POWERTRAINS = ("hybrid", "electric")
CRITICAL_EVENT_TYPES = ("enginelight", "panicbutton")

# Inclusive bounds for valid sensor values. The GPS ranges define the bounding box of the service area.
VALID_RANGES = {
    "gps.latitude": (44.49321, 44.83591),
    "gps.longitude": (11.27662, 11.61932),
    "speed": (0.0, 100.0),
    "tyre_pressure": (1.0, 4.5),
    "num_psg": (0, 75),
    "environmental.temperature": (-5.0, 30.0),
    "environmental.humidity": (0.0, 100.0),
    "battery_temperature": (5.0, 55.0),
}

# Capacity per powertrain: litres for fuel tanks, percent for batteries.
FULL_LEVELS = {"termic": 480.0, "hybrid": 400.0, "electric": 100.0}

# Inactivity timeout: a longer gap ends a bus's trip or marks a partition as idle.
MAX_PAUSE_SECONDS = 120

LOCAL_TIME_ZONE = "Europe/Rome"

# Topic prefixes end in a separator, which is followed by the powertrain or event type.
INBOUND_TELEMETRY_TOPICS = "fleet/telemetry/autobus/"
FLEET_TOPICS = "fleet."
TELEMETRY_TOPICS = "fleet.telemetry.autobus."
PROCESSING_TOPICS = "fleet.processing.autobus.data."
ALARM_TOPICS = "fleet.alarm.autobus."
DASHBOARD_TOPIC = "fleet.processing.autobus.dashboard"
STORAGE_TOPIC = "fleet.processing.autobus.storage"

BROKER_TOPICS = (
    *(TELEMETRY_TOPICS + powertrain for powertrain in POWERTRAINS),
    *(PROCESSING_TOPICS + powertrain for powertrain in POWERTRAINS),
    *(ALARM_TOPICS + event_type for event_type in CRITICAL_EVENT_TYPES),
    DASHBOARD_TOPIC,
    STORAGE_TOPIC,
)
