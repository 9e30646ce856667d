"""Command-line entry point: ``python -m tallycast --data-path incidents.csv --output-path out``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict

from tallycast.operators.catalogue import (
    ALL_FEATURES,
    NEXT_YEAR_FEATURES,
    PAST_ONLY_FEATURES,
)
from tallycast.plans.end_to_end import RunSettings, run_forecast
from tallycast.session import build_session
from tallycast.settings import INCIDENT_LOG, SELECTED_FEATURE_COUNT, LogLayout

# All features, those available at forecast time, and the subset of the latter with no target-year leakage.
CANDIDATE_SETS = {
    "all": ALL_FEATURES,
    "next-year": NEXT_YEAR_FEATURES,
    "past-only": tuple(
        name for name in PAST_ONLY_FEATURES if name in NEXT_YEAR_FEATURES
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for a forecast run."""
    parser = argparse.ArgumentParser(
        "tallycast", description="Forecast next year's event count for every location."
    )
    add = parser.add_argument
    add(
        "-d",
        "--data-path",
        help="the event log: headed CSV, or Parquet if the path ends in .parquet",
    )
    add(
        "-o",
        "--output-path",
        help="folder for the forecast, the model and the evaluation",
    )
    add(
        "-y",
        "--year",
        type=int,
        help="year to label the forecast with (default: the one after the latest)",
    )
    add(
        "-f",
        "--features",
        type=int,
        default=SELECTED_FEATURE_COUNT,
        help="features to keep (default: %(default)s)",
    )
    add(
        "--candidates",
        choices=CANDIDATE_SETS,
        default="all",
        help="features to choose from (default: %(default)s)",
    )
    add(
        "--entity-column",
        default=INCIDENT_LOG.entity,
        help="what to count events for (default: %(default)s)",
    )
    add(
        "--date-column",
        default=INCIDENT_LOG.date,
        help="the day of an event (default: %(default)s)",
    )
    add(
        "--single-line",
        action="store_true",
        help="no CSV field holds a line break, so large files can be split",
    )
    add(
        "--no-save-model", action="store_true", help="leave the model out of the output"
    )
    add(
        "-q",
        "--quiet",
        action="store_true",
        help="show only warnings and the final report",
    )
    add(
        "--config",
        action="store_true",
        help="show the settings that a run would use, and stop",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv``, run the forecast and print its report as JSON."""
    parser = build_parser()
    args = parser.parse_args(argv)
    settings = RunSettings(
        prediction_year=args.year,
        feature_count=args.features,
        save_model=not args.no_save_model,
        multi_line=not args.single_line,
        candidates=CANDIDATE_SETS[args.candidates],
        layout=LogLayout(entity=args.entity_column, date=args.date_column),
    )
    if args.config:
        print(json.dumps(asdict(settings), indent=2))
        return
    if not args.data_path or not args.output_path:
        parser.error("--data-path and --output-path are required")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallycast").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    result = run_forecast(build_session(), args.data_path, args.output_path, settings)
    print(json.dumps(result.report, indent=2))


if __name__ == "__main__":
    main()
