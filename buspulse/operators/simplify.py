"""GPS track simplification using Douglas-Peucker with the time-synchronised distance.

A fix can be dropped if it is close to the position linearly interpolated at its timestamp between
the retained fixes on either side. See Meratnia and de By, "Spatiotemporal Compression
Techniques for Moving Point Objects" (2004).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, lit

from buspulse.functions.geo import EARTH_RADIUS_M
from buspulse.operators.history import BUS_HISTORY, MAX_PAUSE_US
from buspulse.operators.scans import RunningSum

_FIX_COLUMNS = ["time_us", "reading_id", "latitude", "longitude"]


def simplify_tracks(
    fixes: DataFrame, tolerance_m: float, piece_rows: int = 20_000
) -> DataFrame:
    """Simplify tracks so that no dropped fix deviates by more than ``tolerance_m``. Track endpoints are always kept.

    Each bus's fixes are processed in segments of ``piece_rows``, at a cost of at most two extra fixes per segment.
    Rows stream through Python in order, so a worker holds one Arrow batch and one incomplete segment at a time.
    """
    columns = [*_FIX_COLUMNS, "license_plate"]
    sorted_fixes = (
        BUS_HISTORY.scan(fixes, fix_no=RunningSum(lit(1)))
        .repartition("license_plate", ceil(col("fix_no") / piece_rows))
        .sortWithinPartitions("license_plate", "fix_no")
        .select(*columns, ((col("fix_no") - 1) % piece_rows == 0).alias("opens_piece"))
    )

    def simplify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_segment(batches):
            time_us = table["time_us"].to_numpy()
            is_track_start = table["opens_piece"].to_numpy() | (
                np.diff(time_us, prepend=0) > MAX_PAUSE_US
            )
            radians = np.radians(
                [table["latitude"].to_numpy(), table["longitude"].to_numpy()]
            )
            keep_mask = _essential(
                time_us,
                radians,
                is_track_start | np.roll(is_track_start, -1),
                tolerance_m,
            )
            yield from table.select(columns).filter(keep_mask).to_batches()

    return sorted_fixes.mapInArrow(simplify_partition, fixes.select(columns).schema)


def _rebatch_by_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches into tables of complete segments, splitting only where ``opens_piece`` is true."""
    buffer = []
    for batch in batches:
        if (segment_starts := np.flatnonzero(batch["opens_piece"])).size:
            if complete_segments := pa.Table.from_batches(
                [*buffer, batch[: segment_starts[-1]]]
            ):
                yield complete_segments
            buffer, batch = [], batch[segment_starts[-1] :]
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _essential(
    time_us: np.ndarray, radians: np.ndarray, ends: np.ndarray, tolerance_m: float
) -> np.ndarray:
    """Return a mask of the fixes to keep, using vectorized Douglas-Peucker seeded with the endpoint mask ``ends``.

    Each iteration keeps the maximum-error fix of every interval whose error exceeds ``tolerance_m``.
    """
    keep_mask = ends.copy()
    pending_idx = np.flatnonzero(~keep_mask)
    while pending_idx.size:
        retained_idx = np.flatnonzero(keep_mask)
        interval_ids = np.searchsorted(retained_idx, pending_idx)
        prev_idx = retained_idx[interval_ids - 1]
        next_idx = retained_idx[interval_ids]
        time_fraction = (time_us[pending_idx] - time_us[prev_idx]) / (
            time_us[next_idx] - time_us[prev_idx]
        )
        interpolated = radians[:, prev_idx] + time_fraction * (
            radians[:, next_idx] - radians[:, prev_idx]
        )
        error_m = _haversine_m(radians[:, pending_idx], interpolated)

        max_error_m = np.zeros(len(retained_idx))
        np.maximum.at(max_error_m, interval_ids, error_m)
        exceeds_tolerance = max_error_m[interval_ids] > tolerance_m
        split_candidates = np.flatnonzero(
            exceeds_tolerance & (error_m == max_error_m[interval_ids])
        )
        _, first_per_interval = np.unique(
            interval_ids[split_candidates], return_index=True
        )
        keep_mask[pending_idx[split_candidates[first_per_interval]]] = True
        pending_idx = pending_idx[exceeds_tolerance & ~keep_mask[pending_idx]]
    return keep_mask


def _haversine_m(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    hav_lat, hav_lon = np.sin((other - one) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_M
        * np.arcsin(
            np.sqrt(
                np.clip(hav_lat + np.cos(one[0]) * np.cos(other[0]) * hav_lon, 0, 1)
            )
        )
    )
