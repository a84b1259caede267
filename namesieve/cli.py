"""Command-line interface. Takes table locations; cluster settings come from ``spark-submit``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace

from pyspark.sql import SparkSession

from namesieve.columns import KEY
from namesieve.jobs import discover_jobs
from namesieve.learning.suggester import (
    Suggester,
    Thresholds,
    suggestion_table,
    update_suggestions,
)
from namesieve.operators.dictionary import Dictionary, EntryList
from namesieve.operators.keys import union_source_rows
from namesieve.plans.mapping import upkeep
from namesieve.plans.mapping.database_runs import DatabaseLayout, run_in_database
from namesieve.plans.mapping.publishing import run_publish
from namesieve.plans.mapping.runs import run_incremental, run_rebuild
from namesieve.sources.database import Database
from namesieve.sources.stored import bucketed_copy, mapping_table
from namesieve.sources.tables import read_sources, read_table, select_terms
from namesieve.streaming.batches import LISTING_SCHEMA, Schedule, read_parquet_stream
from namesieve.streaming.mapping import COMPACTION_INTERVAL, start_matching

_LOCATION = "a Parquet path or catalog:DATABASE.TABLE"

_SHARED_OPTIONS = {
    "--source": {
        "required": True,
        "action": "append",
        "help": f"{_LOCATION}; may be repeated",
    },
    "--master": {"required": True, "help": f"the master list: {_LOCATION}"},
    "--mapping": {"required": True, "help": f"the mapping: {_LOCATION}"},
    "--erase-old-results": {
        "action": "store_true",
        "help": "leave earlier keys a null result",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("namesieve").setLevel(logging.INFO)
    args.handler(args)


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName("namesieve")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def _cmd_match(args: argparse.Namespace) -> None:
    """Incrementally match unprocessed keys and add them to the mapping."""
    report = run_incremental(
        _get_spark_session(),
        args.source,
        args.master,
        args.mapping,
        args.erase_old_results,
    )
    print(json.dumps(asdict(report)))


def _cmd_match_database(args: argparse.Namespace) -> None:
    """Run incremental matching with all tables in a SQL database."""
    database = Database.from_settings(_get_spark_session(), args.settings, args.profile)
    database = replace(database, split_at=args.split_at)
    layout = DatabaseLayout(args.source_tables, args.master_table, args.mapping_table)
    print(json.dumps(asdict(run_in_database(database, layout, args.erase_old_results))))


def _cmd_rebuild(args: argparse.Namespace) -> None:
    """Rematch all keys and overwrite the mapping."""
    run_rebuild(_get_spark_session(), args.source, args.master, args.mapping)


def _cmd_follow(args: argparse.Namespace) -> None:
    """Stream Parquet listing files from a directory and match new keys."""
    spark = _get_spark_session()
    listings_df = read_parquet_stream(
        spark, args.folder, LISTING_SCHEMA, args.files_per_batch
    )
    entries = EntryList(select_terms(read_table(spark, args.master)))
    mapping = mapping_table(spark, args.mapping)
    schedule = Schedule(args.checkpoint, args.interval)
    start_matching(
        listings_df, entries, mapping, schedule, args.compact_every
    ).awaitTermination()


def _cmd_repair(args: argparse.Namespace) -> None:
    """Rematch stored keys whose results were erased."""
    spark = _get_spark_session()
    dictionary = Dictionary(select_terms(read_table(spark, args.master)))
    upkeep.repair_erased(mapping_table(spark, args.mapping), dictionary)


def _cmd_refresh(args: argparse.Namespace) -> None:
    """Refresh the matches of all stored keys against the current master list."""
    spark = _get_spark_session()
    dictionary = Dictionary(select_terms(read_table(spark, args.master)))
    upkeep.refresh(mapping_table(spark, args.mapping), dictionary)


def _cmd_prune(args: argparse.Namespace) -> None:
    """Move keys that no longer appear in any source to an archive."""
    upkeep.run_prune(_get_spark_session(), args.source, args.mapping, args.archive)


def _cmd_publish(args: argparse.Namespace) -> None:
    """Add new keys, restore erased results and delete keys that no longer appear in any source."""
    run_publish(_get_spark_session(), args.source, args.master, args.mapping)


def _cmd_bucket(args: argparse.Namespace) -> None:
    """Copy the mapping to a new bucketed catalog table so later runs avoid shuffling it."""
    bucketed_copy(
        mapping_table(_get_spark_session(), args.mapping).read(),
        args.table,
        args.buckets,
    )


def _cmd_compact(args: argparse.Namespace) -> None:
    """Compact the mapping's small files, sorting by key."""
    n_files = mapping_table(_get_spark_session(), args.mapping).compact(
        [KEY], args.whole
    )
    print(json.dumps({"superseded_files": n_files}))


def _cmd_learn(args: argparse.Namespace) -> None:
    """Train a model on human reviews to suggest terms for misspelled names, and save it."""
    spark = _get_spark_session()
    source_df = union_source_rows(read_sources(spark, args.source))
    reviews_df = read_table(spark, args.reviews)
    entries_df = select_terms(read_table(spark, args.master))
    thresholds = Thresholds(args.min_chance, args.min_coverage, args.min_promise)
    Suggester.fit(source_df, reviews_df, entries_df, thresholds).save(args.model)


def _cmd_suggest(args: argparse.Namespace) -> None:
    """Update the suggestions table with a saved model's suggestion for each unmatched key."""
    spark = _get_spark_session()
    source_df = union_source_rows(read_sources(spark, args.source))
    model = Suggester.load(spark, args.model)
    entries_df = select_terms(read_table(spark, args.master))
    n_keys = update_suggestions(
        suggestion_table(spark, args.suggestions), source_df, entries_df, model
    )
    print(json.dumps({"searched_keys": n_keys}))


def _cmd_run(args: argparse.Namespace) -> None:
    """Run a job by name. Its input tables are never modified."""
    result_df = discover_jobs()[args.job](_get_spark_session(), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _cmd_list(args: argparse.Namespace) -> None:
    """List the jobs available to the run command."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:28}{job.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "namesieve", description="Match names against a master list."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *shared_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in shared_options:
            subparser.add_argument(option, **_SHARED_OPTIONS[option])
        return subparser

    add_command(
        "match", _cmd_match, "--source", "--master", "--mapping", "--erase-old-results"
    )

    subparser = add_command(
        "match-database", _cmd_match_database, "--erase-old-results"
    )
    subparser.add_argument(
        "--settings", required=True, nargs="+", help="INI files with the profile"
    )
    subparser.add_argument(
        "--profile", required=True, help="the section to use, such as prod or dev"
    )
    subparser.add_argument("--source-tables", nargs="+", default=DatabaseLayout.sources)
    subparser.add_argument("--master-table", default=DatabaseLayout.master_list)
    subparser.add_argument("--mapping-table", default=DatabaseLayout.mapping)
    subparser.add_argument(
        "--split-at", nargs="+", default=(), help="range bounds, found if unset"
    )

    add_command("rebuild", _cmd_rebuild, "--source", "--master", "--mapping")

    subparser = add_command("follow", _cmd_follow, "--master", "--mapping")
    subparser.add_argument("--folder", required=True, help="where the files arrive")
    subparser.add_argument(
        "--checkpoint", required=True, help="where the job records its progress"
    )
    subparser.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )
    subparser.add_argument("--files-per-batch", type=int, default=1000)
    subparser.add_argument(
        "--compact-every", type=int, default=COMPACTION_INTERVAL, metavar="BATCHES"
    )

    add_command("repair", _cmd_repair, "--master", "--mapping")
    add_command("refresh", _cmd_refresh, "--master", "--mapping")

    subparser = add_command("prune", _cmd_prune, "--source", "--mapping")
    subparser.add_argument("--archive", required=True, help=f"the archive: {_LOCATION}")

    add_command("publish", _cmd_publish, "--source", "--master", "--mapping")

    subparser = add_command("bucket", _cmd_bucket, "--mapping")
    subparser.add_argument(
        "--table", required=True, help="the new table, as DATABASE.TABLE"
    )
    subparser.add_argument(
        "--buckets", required=True, type=int, help="as many as shuffle tasks"
    )

    subparser = add_command("compact", _cmd_compact, "--mapping")
    subparser.add_argument(
        "--whole", action="store_true", help="sort all files, also full ones"
    )

    subparser = add_command("learn", _cmd_learn, "--source", "--master")
    subparser.add_argument(
        "--reviews", required=True, help=f"people's verdicts: {_LOCATION}"
    )
    subparser.add_argument("--model", required=True, help="a new folder for the model")
    for name, default in asdict(Thresholds()).items():
        subparser.add_argument(
            f"--{name.replace('_', '-')}", type=float, default=default
        )

    subparser = add_command("suggest", _cmd_suggest, "--source", "--master")
    subparser.add_argument(
        "--model", required=True, help="a folder that learn has written"
    )
    subparser.add_argument(
        "--suggestions", required=True, help=f"the table to keep: {_LOCATION}"
    )

    subparser = add_command("run", _cmd_run)
    subparser.add_argument("job", choices=sorted(discover_jobs()), metavar="JOB")
    subparser.add_argument(
        "--data", required=True, help="a folder of tables or catalog:DATABASE"
    )
    subparser.add_argument(
        "--output", help="a new folder for the result; without it, show some rows"
    )

    add_command("list", _cmd_list)
    return parser
