"""Command-line interface for link runs: ``python -m headpond <command> DATA_DIR OUT_DIR``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from datetime import UTC, datetime

from headpond.operators.nearest import LINK_DISTANCE_M
from headpond.plans import map_layers, refresh, runs
from headpond.plans.run_folder import RunFolder
from headpond.session import build_session


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="headpond", description="Link waterbodies, counties and dams."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, job, help_text: str, with_max_distance: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument("out_dir", help="folder for the tables, layers and log")
        if with_max_distance:
            subparser.add_argument(
                "--max-distance-m",
                type=float,
                default=LINK_DISTANCE_M,
                help="farthest link to make",
            )
        return subparser

    area_parser = add_command(
        "area", runs.link_one_area, "link one area from the stored layers"
    )
    area_parser.add_argument(
        "--bbox",
        nargs=4,
        type=float,
        metavar=("XMIN", "YMIN", "XMAX", "YMAX"),
        help="in degrees",
    )
    area_parser.add_argument("--buffer", help="such as '2 km'; 5 km if left out")
    area_parser.add_argument(
        "--store-dir",
        help="the layers stored by place, for repeated runs; built if missing",
    )
    layers_parser = add_command(
        "layers", runs.link_run_from_layers, "link all requests from the stored layers"
    )
    layers_parser.add_argument(
        "--commit-at",
        nargs="+",
        type=_parse_timestamp,
        default=(),
        help="request times that start a new batch",
    )
    add_command(
        "responses",
        runs.link_run_from_responses,
        "link all requests from their landed replies",
    )
    add_command(
        "resume", runs.resume_link_run, "finish a stopped run over the stored layers"
    )
    refresh_parser = add_command(
        "refresh",
        refresh.refresh_link_run,
        "bring a finished run up to date after dam edits",
    )
    compact_help = "share of redone requests from which the files are rewritten; 0 always rewrites them"
    refresh_parser.add_argument(
        "--compact-from", type=float, default=refresh.COMPACT_FROM, help=compact_help
    )
    add_command(
        "maps",
        map_layers.publish_map_layers,
        "repair, clip and publish the two map layers",
        with_max_distance=False,
    )
    add_command(
        "store",
        map_layers.store_layers,
        "store the layers by place, for runs over single areas",
        with_max_distance=False,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    spark = build_session()
    try:
        options.pop("job")(spark, **options)
    except ValueError as exc:
        parser.error(str(exc))
    reason_counts_df = (
        RunFolder(spark, options["out_dir"]).log().groupBy("reason").count()
    )
    for reason, count in reason_counts_df.orderBy("reason").collect():
        print(f"{reason or 'ok'}: {count}")


if __name__ == "__main__":
    main()
