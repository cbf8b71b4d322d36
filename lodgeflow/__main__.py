"""Command line: run a job over a folder of delivery tables.

    python -m lodgeflow retrain  FOLDER [--delivery N] [--start-at STEP] [--set key=value ...]
    python -m lodgeflow retrain  FOLDER --files DIR --delivery N
    python -m lodgeflow gate     FOLDER [--delivery N]
    python -m lodgeflow gate     MODEL --test-file CSV
    python -m lodgeflow score    FOLDER
    python -m lodgeflow load     FOLDER
    python -m lodgeflow show     FOLDER JOB

Exit status: 0 on success, 1 when a data check or the model gate fails, 2 on a
missing input (folder, test rows or model).
"""

from __future__ import annotations

import argparse
import json
import sys

from .settings import DEFAULTS, Box, Settings


def _value(raw: str, current):
    """The text of a setting in the form of its present value; numbers keep their kind, so 500 means rows and 0.2 a share."""
    if isinstance(current, Box):
        return Box(*(float(x) for x in raw.split(",")))
    if isinstance(current, tuple):
        return tuple(raw.split(","))
    if isinstance(current, int | float) and not isinstance(current, bool):
        return json.loads(raw)
    return type(current)(raw)


def _settings(pairs: list[str]) -> Settings:
    named = (pair.partition("=") for pair in pairs)
    return DEFAULTS.replace(**{key: _value(raw, getattr(DEFAULTS, key)) for key, _, raw in named})


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lodgeflow")
    parser.add_argument("command", choices=["retrain", "gate", "score", "load", "show"])
    parser.add_argument("folder")
    parser.add_argument("job", nargs="?")
    parser.add_argument("--delivery", type=int)
    parser.add_argument("--start-at", default="clean")
    parser.add_argument("--files", help="folder of CSV files of a delivery that retrain starts from; its model is published for FOLDER")
    parser.add_argument("--test-file", help="CSV file of priced listings on which gate measures the saved model given in place of FOLDER")
    parser.add_argument("--set", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--table", help="folder of the table that load adds to; the same folder resumes a stopped load")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    if args.files and args.delivery is None:
        parser.error("--files needs the number of the delivery")

    from .session import build_session

    spark = build_session(args.master, f"lodgeflow-{args.command}")
    settings = _settings(args.set)
    try:
        if args.command == "retrain":
            from .plans.modeling import retrain, retrain_folder

            if args.files:
                result = retrain_folder(spark, args.files, args.delivery, settings, publish_for=args.folder)
            else:
                result = retrain(spark, args.folder, args.delivery, settings, start_at=args.start_at)
            print(json.dumps(result, default=str))
            return 0 if result["passed"] else 1
        if args.command == "gate":
            from .plans.modeling import eval_gate_run, gate_file

            gated = gate_file(spark, args.folder, args.test_file, settings) if args.test_file else eval_gate_run(spark, args.folder, args.delivery, settings)
            row = gated.first()
            print(json.dumps(row.asDict()))
            for name, ok in (("r2", row.r2 is not None and row.r2 >= row.min_r2_gate), ("mae", row.mae is not None and row.mae <= row.max_mae_gate)):
                if not ok:
                    print(f"gate failed on {name}", file=sys.stderr)
            return 0 if row.passed else 1
        if args.command == "score":
            from .plans.modeling import score_price_requests

            print(score_price_requests(spark, args.folder, settings).count(), "requests scored")
            return 0
        if args.command == "load":
            from .plans.records import load_delivery_files

            print(load_delivery_files(spark, args.folder, args.table).count(), "rows loaded")
            return 0
        import importlib

        for module in ("deliveries", "listings", "checks", "splits", "evaluation", "features", "records", "modeling"):
            mod = importlib.import_module(f".plans.{module}", __package__)
            if hasattr(mod, args.job or ""):
                getattr(mod, args.job)(spark, args.folder).show(50, truncate=False)
                return 0
        print(f"unknown job {args.job!r}", file=sys.stderr)
        return 2
    except FileNotFoundError as exc:
        print(str(exc), file=sys.stderr)
        return 2
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
