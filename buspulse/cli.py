"""Command-line interface to run a streaming job, compute a report, compact stored collections, or count words."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from buspulse.catalog import REPORTS, STREAM_JOBS
from buspulse.plans.words import count_words_in_files
from buspulse.schemas import TABLE_SCHEMAS
from buspulse.session import cluster_session, create_local_session
from buspulse.sources.collections import DocumentStore
from buspulse.sources.folders import Location, validate_locations
from buspulse.sources.outputs import save
from buspulse.sources.tables import (
    skip_existing_files,
    stream_random_draws,
    stream_files,
)
from buspulse.sources.topics import START_POSITIONS, KafkaTopics
from buspulse.streaming.job import StreamJob, Workspace
from buspulse.thresholds import ALARMS, DEFAULT_THRESHOLDS, Thresholds


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Invalid thresholds or paths exit with a usage error before any data is read."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("buspulse").setLevel(logging.DEBUG if args.echo else logging.INFO)
    try:
        options = {}
        if "tyre_limit" in args:
            options["thresholds"] = Thresholds(
                **{alarm.name: getattr(args, f"{alarm.name}_limit") for alarm in ALARMS}
            )
        spark = create_local_session(args.cores) if args.cores else cluster_session()
        if getattr(args, "publish_to", None):
            options["topics"] = KafkaTopics(
                spark, args.publish_to, partitions=args.partitions
            )
        run = args.prepare(spark, args, options)
    except (ValueError, FileNotFoundError, NotADirectoryError) as error:
        parser.error(str(error))
    run()


def _prepare_job(
    spark: SparkSession, args: argparse.Namespace, options: dict
) -> Callable[[], None]:
    workspace = Workspace(
        Location(spark, args.output), Location(spark, args.checkpoint), args.interval
    )
    validate_locations(
        Location(spark, args.input) if args.input else None,
        workspace.output,
        workspace.checkpoint,
    )
    if "dictionary" in args:
        validate_locations(Location(spark, args.dictionary))
        options["dictionary"] = spark.read.schema(TABLE_SCHEMAS["word_list"]).parquet(
            args.dictionary
        )
    job = args.target(workspace, **options)
    stream = _read_input_stream(spark, args, workspace)
    return lambda: job.run_to_end(stream) if args.end_of_input else job.run(stream)


def _read_input_stream(
    spark: SparkSession, args: argparse.Namespace, workspace: Workspace
) -> DataFrame:
    if getattr(args, "kafka", None):
        return KafkaTopics(spark, args.kafka, args.start_at, args.batch_size).subscribe(
            args.target.subscription
        )
    if getattr(args, "random_ids", None):
        return stream_random_draws(spark, args.random_ids)
    file_stream = stream_files(
        Location(spark, args.input), TABLE_SCHEMAS[args.target.source], args.batch_size
    )
    return (
        skip_existing_files(file_stream, workspace.checkpoint)
        if args.start_at == "latest"
        else file_stream
    )


def _prepare_report(
    spark: SparkSession, args: argparse.Namespace, options: dict
) -> Callable[[], None]:
    if args.output is None:
        validate_locations(Location(spark, args.tables))
        return lambda: args.target(spark, args.tables, **options).show(truncate=False)
    output = Location(spark, args.output)
    validate_locations(Location(spark, args.tables), output)
    if _accepts_parameter(args.target, "output"):
        options["output"] = args.output
    return lambda: save(args.target(spark, args.tables, **options), output / "result")


def _prepare_compaction(
    spark: SparkSession, args: argparse.Namespace, options: dict
) -> Callable[[], None]:
    collections_dir = Location(spark, args.collections)
    validate_locations(collections_dir)
    return lambda: print(
        f"compacted {len(DocumentStore(collections_dir).compact())} dates"
    )


def _prepare_word_count(
    spark: SparkSession, args: argparse.Namespace, options: dict
) -> Callable[[], None]:
    validate_locations(Location(spark, args.input), Location(spark, args.output))
    return lambda: count_words_in_files(spark, args.input, args.output, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="buspulse", description="Analytics for the telemetry of a bus fleet."
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local cores instead of what spark-submit provides",
    )
    parser.add_argument(
        "--echo",
        action="store_true",
        help="show the first rows of every batch that is written",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    stream_cmd = commands.add_parser("stream", help="run a streaming job")
    stream_cmd.set_defaults(prepare=_prepare_job)
    for job, job_parser in _add_subcommands(stream_cmd, STREAM_JOBS):
        _add_job_arguments(job_parser, job)

    report_cmd = commands.add_parser("report", help="run a batch job")
    report_cmd.set_defaults(prepare=_prepare_report)
    for _, report_parser in _add_subcommands(report_cmd, REPORTS):
        report_parser.add_argument(
            "--tables", required=True, help="folder of the input tables"
        )
        report_parser.add_argument(
            "--output",
            help="folder for the result; without it the first rows are printed",
        )

    compact_cmd = commands.add_parser(
        "compact", help="merge the small files of stored collections"
    )
    compact_cmd.set_defaults(prepare=_prepare_compaction)
    compact_cmd.add_argument(
        "--collections",
        required=True,
        help="the folder 'collections' in a storage job's output",
    )

    word_count_cmd = commands.add_parser(
        "word-count", help="count the words of text files"
    )
    word_count_cmd.set_defaults(prepare=_prepare_word_count)
    word_count_cmd.add_argument(
        "--input", required=True, help="text file or folder of text files"
    )
    word_count_cmd.add_argument(
        "--output", required=True, help="new folder for the counts"
    )
    return parser


def _add_subcommands(
    parser: argparse.ArgumentParser, targets: Mapping[str, Callable]
) -> list[tuple]:
    """Add a subcommand per job or report, with alarm threshold and Kafka output options where supported."""
    subparsers = parser.add_subparsers(dest="name", metavar="NAME", required=True)
    target_parsers = []
    for name, target in targets.items():
        summary = inspect.getdoc(target).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(target)
        )
        subparser.set_defaults(target=target)
        for alarm in ALARMS if _accepts_parameter(target, "thresholds") else ():
            default = DEFAULT_THRESHOLDS.limit(alarm)
            subparser.add_argument(
                f"--{alarm.name}-limit",
                type=alarm.limit_type,
                default=default,
                help=f"({default})",
            )
        if _accepts_parameter(target, "topics"):
            subparser.add_argument(
                "--publish-to",
                nargs="+",
                metavar="HOST:PORT",
                help="use Kafka instead of folders",
            )
            subparser.add_argument(
                "--partitions",
                type=int,
                default=1,
                help="partitions of each Kafka topic (1)",
            )
        target_parsers.append((target, subparser))
    return target_parsers


def _add_job_arguments(parser: argparse.ArgumentParser, job: type[StreamJob]) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--input", help=f"Parquet file or folder with the columns of {job.source}"
    )
    if job.subscription:
        source.add_argument(
            "--kafka",
            nargs="+",
            metavar="HOST:PORT",
            help="read the job's topics from these brokers",
        )
    if job.source == "word_draws":
        source.add_argument(
            "--random-ids",
            type=int,
            metavar="N",
            help="draw five ids below N every second",
        )
    parser.add_argument("--output", required=True, help="folder for the job's tables")
    parser.add_argument(
        "--checkpoint", required=True, help="folder from which the job resumes"
    )
    parser.add_argument(
        "--start-at",
        choices=START_POSITIONS,
        default="earliest",
        help="where the first run begins",
    )
    run_mode = parser.add_mutually_exclusive_group()
    run_mode.add_argument(
        "--interval",
        help='keep running with a batch every so often, such as "5 seconds"',
    )
    run_mode.add_argument(
        "--end-of-input",
        action="store_true",
        help="no more will come: hand on all open windows",
    )
    parser.add_argument(
        "--batch-size", type=int, help="the most files, or Kafka records, in one batch"
    )
    if _accepts_parameter(job, "dictionary"):
        parser.add_argument(
            "--dictionary", required=True, help="Parquet table of word_id and word"
        )


def _accepts_parameter(target: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(target).parameters
