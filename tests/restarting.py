"""Helpers for running a streaming job incrementally and testing recovery from a simulated crash."""

from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from buspulse.schemas import TABLE_SCHEMAS
from buspulse.sources.folders import Location
from buspulse.sources.tables import stream_files
from buspulse.streaming.job import StreamJob, Workspace
from tests.awkward import write_table
from tests.comparing import read_table_rows

_ARRIVAL_ORDER_COLUMNS = {
    "topic_records": ("broker_time", "record_id"),
    "inbound_messages": ("received_at", "message_id"),
    "contacts": ("seq_no",),
    "word_draws": ("draw_id",),
}


@dataclass(frozen=True)
class CrashingWorkspace(Workspace):
    """Workspace that fails each micro-batch after its output is written but before Spark commits it to the checkpoint."""

    def start(self, name, stream, batch_handler, mode="append"):
        def handle_and_crash(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            raise RuntimeError("crash staged by the test")

        return super().start(name, stream, handle_and_crash, mode)


def append_and_process(job: StreamJob, rows: list[dict]) -> StreamJob:
    """Append ``rows`` to the job's source table and run the job on all unprocessed input."""
    input_dir = Path(job.workspace.output.path).parent
    write_table(
        input_dir,
        job.source,
        rows,
        part=f"delivery-{len(list(input_dir.glob('*.parquet/*')))}",
    )
    job.run(
        stream_files(
            Location(job.workspace.output.spark, input_dir / f"{job.source}.parquet"),
            TABLE_SCHEMAS[job.source],
        )
    )
    return job


def run_with_crash(
    job_class: type[StreamJob],
    workspace: Workspace,
    tables_dir: str,
    order=None,
    **options,
) -> StreamJob:
    """Process the source table in three chunks, each with a new job instance, and crash the second run."""
    order = order or _ARRIVAL_ORDER_COLUMNS[job_class.source]
    rows = sorted(
        read_table_rows(tables_dir, job_class.source),
        key=lambda row: [row[column] for column in order],
    )
    first, second, third = (
        rows[start:end]
        for start, end in pairwise([0, len(rows) // 2, len(rows) * 3 // 4, None])
    )

    append_and_process(job_class(workspace, **options), first)
    with pytest.raises(StreamingQueryException, match="crash staged by the test"):
        append_and_process(
            job_class(
                CrashingWorkspace(workspace.output, workspace.checkpoint), **options
            ),
            second,
        )
    return append_and_process(job_class(workspace, **options), third)
