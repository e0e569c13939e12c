"""Column expressions over the ``collected_metrics`` struct of a stored reading or decoded payload."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, get, lit, when
from pyspark.sql.types import NumericType

from buspulse.fleet import (
    FAILING_STATUSES,
    FULL_LEVELS,
    POWERTRAINS,
    STATUS_SCALE,
    VALID_RANGES,
)
from buspulse.schemas import METRICS, flatten_field_types

NUMERIC_METRICS = [
    path
    for path, dtype in flatten_field_types(METRICS).items()
    if isinstance(dtype, NumericType)
]
# Metrics nested under the powertrain-specific structs.
SECTION_METRICS = (
    "battery_level",
    "battery_temperature",
    "fuel_level",
    "fuel_consumption",
)


def metric(path: str) -> Column:
    """Return the metric at a dotted path. ``SECTION_METRICS`` are read from the row's powertrain struct."""
    if path not in SECTION_METRICS:
        return col(f"collected_metrics.{path}")
    return _select_by_powertrain(
        **{
            section: (
                f"collected_metrics.{section}.{path}"
                if path in METRICS[section].dataType.names
                else "null"
            )
            for section in POWERTRAINS
        }
    )


def metric_columns(*paths: str) -> dict[str, Column]:
    """Return the metric columns for ``paths``, keyed by leaf field name."""
    return {path.rpartition(".")[2]: metric(path) for path in paths}


def in_range(path: str) -> Column:
    return metric(path).between(*VALID_RANGES[path])


def valid_metric(path: str) -> Column:
    """Return the metric, or null if it is outside its valid range."""
    return when(in_range(path), metric(path))


def powertrain() -> Column:
    """Infer the powertrain from the first non-null struct: ``hybrid``, then ``electric``, defaulting to ``termic``."""
    return _select_by_powertrain(**{name: f"'{name}'" for name in POWERTRAINS})


def powertrain_code() -> Column:
    """Return the powertrain's index in ``POWERTRAINS``. Unlike a string, it fits in a hash aggregation buffer."""
    return _select_by_powertrain(
        **{name: str(code) for code, name in enumerate(POWERTRAINS)}
    )


def powertrain_name(code: Column) -> Column:
    return get(lit(list(POWERTRAINS)), code)


def energy_level() -> Column:
    """Return the battery level in percent for electric buses, otherwise the fuel level in litres."""
    return when(powertrain() == "electric", metric("battery_level")).otherwise(
        metric("fuel_level")
    )


def full_level(code: Column) -> Column:
    """Return the ``energy_level`` at full capacity for the given powertrain code."""
    return get(lit([FULL_LEVELS[name] for name in POWERTRAINS]), code)


def status_level(component: str) -> Column:
    """Return the zero-based index of the engine or brake status in ``STATUS_SCALE``, or null if unrecognised."""
    when_clauses = " ".join(
        f"when '{status}' then {level}" for level, status in enumerate(STATUS_SCALE)
    )
    return expr(f"case collected_metrics.{component}_status {when_clauses} end")


def status_name(level: Column) -> Column:
    return get(lit(list(STATUS_SCALE)), level)


def is_failing(component: str, statuses: Sequence[str] = FAILING_STATUSES) -> Column:
    """Return whether the engine or brake status exactly matches one of ``statuses``. Never null."""
    return coalesce(metric(f"{component}_status").isin(*statuses), lit(False))


def _select_by_powertrain(termic: str, hybrid: str, electric: str) -> Column:
    """Select one of three SQL expressions based on which powertrain struct is present."""
    return expr(f"""case when collected_metrics.hybrid is not null then {hybrid}
                 when collected_metrics.electric is not null then {electric}
                 else {termic} end""")
