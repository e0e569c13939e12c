"""Deduplicate redelivered messages using a bounded per-session cache of packet ids.

The cache (``memory``) maps a packet id (``mid``) to its payload timestamp (``stamp``). A message is
dropped if it is flagged as a redelivery and its packet id is cached. Any other message is added to the
cache; if the cache is full, the entries with the smallest timestamp are evicted first.

Each decision depends on all earlier ones, but a single session may carry a third of the traffic. Sessions
are therefore split into chunks that run speculatively in parallel, initially from an empty cache. A chunk
is rerun whenever its assumed start state turns out to be stale. At convergence, the result equals that of
a sequential pass. A small cache quickly becomes independent of its start state, and entries that are never
evicted propagate across any number of chunks in one iteration, so the number of iterations does not grow
with session length.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, explode, floor, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType

from buspulse.operators.rows import last_per_key
from buspulse.schemas import DOUBLE, INT, LONG, struct_of
from buspulse.sources.folders import Location, materialize

CHUNK_ROWS = 250_000

_CACHE_TYPE = ArrayType(struct_of(mid=INT, stamp=DOUBLE))
SESSION_CACHE_SCHEMA = struct_of(session_id=LONG, memory=_CACHE_TYPE)
_CHUNK_START_SCHEMA = struct_of(session_id=LONG, chunk=LONG, memory=_CACHE_TYPE)
# ``written`` is a bitmap of the packet ids that the chunk cached; ``evicted`` is the maximum timestamp it evicted.
_CHUNK_RESULT_SCHEMA = struct_of(
    session_id=LONG,
    chunk=LONG,
    assumed=_CACHE_TYPE,
    memory=_CACHE_TYPE,
    dropped=ArrayType(LONG),
    written=BinaryType(),
    evicted=DOUBLE,
)
_PACKET_ID_COUNT = 2**16
_CHUNK_KEY = ["session_id", "chunk"]
_MESSAGE_COLUMNS = ["message_id", "mid", "dup", "stamp"]


@dataclass(frozen=True)
class RedeliveryResult:
    """The ``message_id`` of every dropped message and the final cache state of every session."""

    dropped: DataFrame
    memories: DataFrame


def detect_redeliveries(
    messages: DataFrame,
    session_caches: DataFrame,
    capacity: int,
    scratch: Location,
    chunk_rows: int = CHUNK_ROWS,
) -> RedeliveryResult:
    """Detect each session's redeliveries in ``message_id`` order, starting from its state in ``session_caches``.

    The result is backed by files under ``scratch``.
    """
    if capacity < 1:
        raise ValueError("a memory must hold at least one packet number")
    chunked = _with_chunk(
        messages.select("session_id", *_MESSAGE_COLUMNS), chunk_rows, scratch
    )
    starts = session_caches.select(
        "session_id", lit(0).cast("bigint").alias("chunk"), "memory"
    )
    results = _run_until_converged(chunked, starts, capacity, scratch)

    initial_caches = session_caches.withColumn("chunk", lit(-1))
    latest_caches = last_per_key(
        results.select(*initial_caches.columns).unionByName(initial_caches),
        ["session_id"],
        ["chunk"],
    )
    return RedeliveryResult(
        results.select(explode("dropped").alias("message_id")),
        latest_caches.drop("chunk"),
    )


def _with_chunk(messages: DataFrame, chunk_rows: int, scratch: Location) -> DataFrame:
    """Add a dense, 0-based ``chunk`` index per session. Ids are unique, so no chunk exceeds 2 * ``chunk_rows`` rows."""
    messages_with_block = messages.withColumn(
        "block", floor(col("message_id") / chunk_rows)
    )
    preceding_row_count = F.sum("count").over(
        Window.partitionBy("session_id").orderBy("block")
    ) - col("count")
    chunk_index = (
        dense_rank().over(Window.partitionBy("session_id").orderBy("stretch")) - 1
    )
    blocks = (
        messages_with_block.groupBy("session_id", "block")
        .count()
        .withColumn("stretch", floor(preceding_row_count / chunk_rows))
        .select("session_id", "block", chunk_index.cast("bigint").alias("chunk"))
    )
    # Both sides of a join run concurrently, so each would read and decode any messages Spark has not cached yet.
    # Materializing the blocks first fills that cache in one pass and lets Spark plan the join from their actual size.
    return messages_with_block.join(
        materialize(blocks, scratch), ["session_id", "block"]
    ).drop("block")


def _run_until_converged(
    chunked: DataFrame, starts: DataFrame, capacity: int, scratch: Location
) -> DataFrame:
    results = materialize(_run_chunks(chunked, starts, capacity), scratch)
    later_chunks = None
    while True:
        sorted_results = (
            results.drop("dropped")
            .repartition("session_id")
            .sortWithinPartitions(*_CHUNK_KEY)
        )
        stale_chunks = sorted_results.mapInArrow(
            lambda batches: _recompute_stale_start_states(batches, capacity),
            _CHUNK_START_SCHEMA,
        )
        min_chunk, max_chunk = stale_chunks.agg(F.min("chunk"), F.max("chunk")).first()
        if min_chunk is None:
            return results
        # Sort by chunk before writing so that reads can skip data outside the stale range.
        later_chunks = later_chunks or materialize(
            chunked.where("chunk > 0").sortWithinPartitions("chunk"), scratch
        )
        stale_chunks = materialize(stale_chunks, scratch)
        rerun_messages = later_chunks.where(
            col("chunk").between(min_chunk, max_chunk)
        ).join(stale_chunks, _CHUNK_KEY, "left_semi")
        rerun_results = _run_chunks(rerun_messages, stale_chunks, capacity)
        results = materialize(
            results.join(stale_chunks, _CHUNK_KEY, "left_anti").unionByName(
                rerun_results
            ),
            scratch,
        )


def _recompute_stale_start_states(
    result_batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Yield a new start state for each stale chunk: exact for a session's first stale chunk, otherwise estimated."""
    memory = None
    for batch in result_batches:
        stale_chunks = []
        for result in batch.to_pylist():
            if result["chunk"] == 0 or result["assumed"] == memory:
                memory = result["memory"]
            else:
                stale_chunks.append(result | {"memory": memory})
                memory = _estimate_end_state(result, memory, capacity)
        yield pa.RecordBatch.from_pylist(
            stale_chunks, to_arrow_schema(_CHUNK_START_SCHEMA)
        )


def _estimate_end_state(result: dict, start: list[dict], capacity: int) -> list[dict]:
    """Estimate a chunk's final cache for a new ``start``: entries it wrote plus those it does not overwrite or evict."""
    is_written = np.unpackbits(np.frombuffer(result["written"], np.uint8))
    written_entries = [
        entry
        for entry in result["memory"]
        if is_written[entry["mid"] % _PACKET_ID_COUNT]
    ]
    inherited_entries = [
        entry for entry in start if not is_written[entry["mid"] % _PACKET_ID_COUNT]
    ]
    retained_entries = [
        entry for entry in inherited_entries if entry["stamp"] > result["evicted"]
    ]
    return sorted(
        heapq.nlargest(
            capacity, written_entries + retained_entries, itemgetter("stamp")
        ),
        key=itemgetter("mid"),
    )


def _run_chunks(chunked: DataFrame, starts: DataFrame, capacity: int) -> DataFrame:
    result_schema = to_arrow_schema(_CHUNK_RESULT_SCHEMA)

    def run_chunk(key: tuple, messages: pa.Table, start: pa.Table) -> pa.Table:
        assumed_state = start["memory"][0].as_py() if start.num_rows else []
        memory = {entry["mid"]: entry["stamp"] for entry in assumed_state}
        sorted_messages = messages.sort_by("message_id")
        dropped_ids, max_evicted_timestamp = _deduplicate_chunk(
            zip(
                *[
                    sorted_messages[name].to_numpy().tolist()
                    for name in _MESSAGE_COLUMNS
                ]
            ),
            memory,
            capacity,
        )
        written_packet_ids = messages["mid"].to_numpy()[
            ~np.isin(messages["message_id"], dropped_ids)
        ]
        result = {
            "session_id": key[0].as_py(),
            "chunk": key[1].as_py(),
            "assumed": assumed_state,
            "memory": [
                {"mid": packet_id, "stamp": timestamp}
                for packet_id, timestamp in sorted(memory.items())
            ],
            "dropped": dropped_ids,
            "written": np.packbits(
                np.bincount(
                    written_packet_ids % _PACKET_ID_COUNT, minlength=_PACKET_ID_COUNT
                )
                > 0
            ).tobytes(),
            "evicted": max_evicted_timestamp,
        }
        return pa.Table.from_pylist([result], result_schema)

    return (
        chunked.groupBy(*_CHUNK_KEY)
        .cogroup(starts.groupBy(*_CHUNK_KEY))
        .applyInArrow(run_chunk, _CHUNK_RESULT_SCHEMA)
    )


def _deduplicate_chunk(
    messages: Iterable[tuple], memory: dict[int, float], capacity: int
) -> tuple[list[int], float]:
    """Update the ``memory`` cache in place. Return the dropped message ids and the maximum evicted timestamp."""
    eviction_heap = sorted(
        (timestamp, packet_id) for packet_id, timestamp in memory.items()
    )
    dropped_ids, max_evicted_timestamp = [], -math.inf
    for message_id, packet_id, is_redelivery, timestamp in messages:
        if is_redelivery and packet_id in memory:
            dropped_ids.append(message_id)
            continue
        # Lazy deletion: overwritten entries stay in the heap, and popping them frees no cache space.
        while len(memory) >= capacity:
            min_timestamp = eviction_heap[0][0]
            max_evicted_timestamp = max(max_evicted_timestamp, min_timestamp)
            while eviction_heap and eviction_heap[0][0] == min_timestamp:
                _, old_packet_id = heapq.heappop(eviction_heap)
                if memory.get(old_packet_id) == min_timestamp:
                    del memory[old_packet_id]
        memory[packet_id] = timestamp
        heapq.heappush(eviction_heap, (timestamp, packet_id))
    return dropped_ids, max_evicted_timestamp
