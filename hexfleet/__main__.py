"""Run one job from the command line.

    python -m hexfleet JOB DATA_DIR [--out PATH] [--show N]

JOB is a job name from ``hexfleet.plans`` (for example ``detect_anomalies`` or
``evaluate_detection``); DATA_DIR holds the fleet tables.  With ``--out`` the
result is written as Parquet, otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from hexfleet.plans import detection, models, publishing, reports

MODULES = (detection, reports, publishing, models)
NOT_JOBS = {"enriched_pings", "features_of", "decisions_of", "decisions_for", "output_path"}


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                if name not in NOT_JOBS and name.islower():
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hexfleet", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    from hexfleet.session import local_session

    spark = local_session()
    result = jobs()[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
