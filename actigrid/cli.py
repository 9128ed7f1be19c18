"""Command line: run one job over a folder of study tables and write its output.

    python -m actigrid.cli JOB --tables FOLDER --out FOLDER [--master local[8]]

Pipelines with published outputs write them (see ``actigrid.plans.outputs``); any other
job's DataFrame is written as Parquet under ``OUT/JOB``.
"""

from __future__ import annotations

import argparse
import inspect

from actigrid.plans import absolute, devices, exports, ingest, merge, outputs, profile, reconcile, relative, steps, truth, views
from actigrid.session import build_session
from actigrid.sources.writers import write_table
from actigrid.streaming import ingest as stream_ingest

MODULES = [ingest, relative, absolute, truth, steps, merge, devices, profile, reconcile, exports, views, stream_ingest]


def jobs() -> dict:
    """Public job functions of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = inspect.signature(fn).parameters.values()
            if [p.name for p in params if p.default is p.empty] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("--tables", required=True)
    parser.add_argument("--out", required=True)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.job in outputs.WRITERS:
        outputs.WRITERS[args.job](spark, args.tables, args.out)
    else:
        write_table(jobs()[args.job](spark, args.tables), f"{args.out.rstrip('/')}/{args.job}")


if __name__ == "__main__":
    main()
