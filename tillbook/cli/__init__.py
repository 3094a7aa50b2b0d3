"""Command-line interface. Every command exits with status 1 on any error or failed check."""

import argparse
import logging
from collections.abc import Callable, Sequence

from tillbook import catalog, schemas
from tillbook.cli import batch, continuous
from tillbook.session import build_session
from tillbook.sources.outside import Location

log = logging.getLogger("tillbook")

_FOLDER_HELP = {
    "input": "folder with sales and customers as .json or .csv, each a file or a folder of files",
    "store": "folder of the stored tables",
    "data": "folder for exported and staged files",
    "output": "folder for the report folders",
    "workspace": "folder with store, data, clean-output, raw-output and dashboard",
    "tables": "folder of Parquet tables such as sale_docs.parquet and sale_inbox.parquet",
}
_RUN_ID_HELP = "name of this run; giving a stopped run's name writes only the reports that it lacks"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    for role in ("source", "target"):
        if f"{role}_format" in options:
            data_format = options.pop(f"{role}_format")
            format_options = dict(options.pop(f"{role}_options"))
            options[role] = Location(
                data_format, format_options, options.pop(f"{role}_arrays_in", None)
            )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        command(build_session(), **options)
    except Exception:
        log.exception("the command failed")
        return 1
    return 0


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_location_args(
    parser: argparse.ArgumentParser, role: str, prefix: str = ""
) -> None:
    parser.add_argument(
        f"--{prefix}format",
        dest=f"{role}_format",
        default="parquet",
        help=f"the {role}'s data source",
    )
    parser.add_argument(
        f"--{prefix}option",
        dest=f"{role}_options",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="an option of that data source; {collection} in it stands for the collection's or report's name",
    )
    if role == "source":
        parser.add_argument(
            "--arrays-in",
            dest="source_arrays_in",
            help="the column, if any, with whole JSON arrays",
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Sales and customer reporting on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[..., None], *dir_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for dir_arg in dir_args:
            subparser.add_argument(
                f"--{dir_arg}",
                dest=f"{dir_arg}_dir",
                required=True,
                help=_FOLDER_HELP[dir_arg],
            )
        return subparser

    add_command("run-all", batch.run_all, "input", "workspace")
    add_command(
        "clean-reports", batch.run_clean_reports, "input", "output"
    ).add_argument("--run-id", help=_RUN_ID_HELP)
    raw_reports_parser = add_command(
        "raw-reports", batch.run_raw_reports, "store", "output"
    )
    raw_reports_parser.add_argument("--run-id", help=_RUN_ID_HELP)
    _add_location_args(raw_reports_parser, "source")
    source_reports_parser = add_command("source-reports", batch.run_source_reports)
    _add_location_args(source_reports_parser, "source")
    _add_location_args(source_reports_parser, "target", prefix="target-")

    init_parser = add_command("init-store", batch.init_store, "input", "store")
    init_parser.add_argument(
        "--defaults",
        dest="defaults_dir",
        help="folder of fallback .json files, like --input",
    )
    import_parser = add_command("import", batch.import_files, "input", "store")
    import_parser.add_argument(
        "--unique-emails", action="store_true", help="admit only one customer per email"
    )
    load_parser = add_command("load", batch.load, "store")
    save_parser = add_command("save", batch.save, "store")
    load_parser.add_argument("collection", choices=schemas.COLLECTION_FIELDS)
    save_parser.add_argument("table")
    save_parser.add_argument(
        "--mode",
        default="error",
        help="Spark's save mode; by default an existing target is an error",
    )
    _add_location_args(load_parser, "source")
    _add_location_args(save_parser, "target")
    add_command("erase", batch.erase, "tables", "store")
    add_command("export", batch.export, "store", "data")
    add_command("stage-csv", batch.stage_csv, "store", "data")

    add_command("verify", batch.verify, "store")
    add_command("status", batch.status, "workspace")
    add_command("drift", batch.drift, "store")
    dashboard_parser = add_command("dashboard", batch.refresh_dashboard, "workspace")
    dashboard_parser.add_argument(
        "--live", action="store_true", help="ignore stored reports and result files"
    )
    add_command("panels", batch.show_panels, "workspace")

    apply_parser = add_command("apply", continuous.apply_inbox, "tables", "store")
    apply_parser.add_argument("job", choices=continuous.INBOX_JOBS)
    apply_parser.add_argument(
        "--rebuild",
        action="store_true",
        help="build a derived table anew from the collections first",
    )
    stream_parser = add_command("stream", continuous.stream, "tables", "store")
    stream_parser.add_argument("job", choices=continuous.STREAM_JOBS)
    stream_parser.add_argument(
        "--interval",
        help="such as '30 seconds'; by default the stream ends when it has caught up",
    )

    add_command("queries", batch.list_queries)
    query_parser = add_command("query", batch.run_query, "tables")
    query_parser.add_argument("name", choices=catalog.queries(), metavar="NAME")
    query_parser.add_argument(
        "--output",
        dest="output_dir",
        help="new folder for the result as Parquet; else it is shown",
    )
    return parser
