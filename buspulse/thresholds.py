"""Definitions of the four alarms and their thresholds."""

from dataclasses import dataclass

from buspulse.fleet import VALID_RANGES

# Treat means within this tolerance as equal, so floating-point summation order cannot flip an alarm.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class Alarm:
    """An alarm definition: its flag and measure columns in the window summary, and its valid threshold range.

    A threshold must be of type ``limit_type`` and lie strictly between the two ``limit_bounds``.
    """

    name: str
    flag: str
    measure: str
    limit_type: type
    limit_bounds: tuple[float, float]
    raised_when_low: bool = False


ALARMS = (
    Alarm(
        "tyre",
        "alarm_tyre_press",
        "avg_tyre_press",
        float,
        VALID_RANGES["tyre_pressure"],
        raised_when_low=True,
    ),
    Alarm("engine", "alarm_engine_stat", "count_engine_stat", int, (0, float("inf"))),
    Alarm("brake", "alarm_brake_stat", "count_brake_stat", int, (0, float("inf"))),
    Alarm(
        "battery",
        "alarm_battery_temp",
        "avg_battery_temp",
        float,
        VALID_RANGES["battery_temperature"],
    ),
)


@dataclass(frozen=True)
class Thresholds:
    """Inclusive alarm thresholds for a one-minute window.

    ``tyre`` is a mean pressure in bar, ``engine`` and ``brake`` are counts of failing statuses, and
    ``battery`` is a mean temperature in degrees Celsius.
    """

    tyre: float = 2.0
    engine: int = 12
    brake: int = 15
    battery: float = 45.0

    def __post_init__(self) -> None:
        for alarm in ALARMS:
            limit = self.limit(alarm)
            low, high = alarm.limit_bounds
            if type(limit) is not alarm.limit_type:
                raise TypeError(
                    f"the {alarm.name} limit must be of type {alarm.limit_type.__name__}, got {limit!r}"
                )
            if not low < limit < high:
                raise ValueError(
                    f"the {alarm.name} limit must lie strictly between {low} and {high}, got {limit}"
                )

    def limit(self, alarm: Alarm) -> float:
        return getattr(self, alarm.name)


DEFAULT_THRESHOLDS = Thresholds()
