"""Command-line entry of the batch job.

    spark-submit crashlens/cli.py config.yaml [--resume] [--concurrent N]
    python -m crashlens.cli config.yaml [--resume] [--concurrent N]

Stores the ten reports configured in ``config.yaml`` (see
:mod:`crashlens.plans.batch`), then prints the rows stored per report and the
headline answers.  Only the driver imports this package (the analyses run no
Python on executors), so submitting this file is enough.
"""

from __future__ import annotations

import argparse
import os
import sys

if not __package__:
    # Run as a script (spark-submit crashlens/cli.py): make the package importable.
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from crashlens.plans.batch import BatchConfig, headline_answers, run_reports
from crashlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Store the ten crash reports.")
    parser.add_argument("config", help="YAML file with inputs, output folders and format")
    parser.add_argument("--resume", action="store_true",
                        help="keep report folders a previous run completed")
    parser.add_argument("--concurrent", type=int, default=1,
                        help="number of reports to run at the same time")
    args = parser.parse_args(argv)

    spark = build_session(app_name="crash-reports")
    config = BatchConfig.from_yaml(args.config)
    run_reports(spark, config, resume=args.resume, concurrent=args.concurrent).orderBy("report").show()
    for n, answer in headline_answers(spark, config).items():
        print(f"report {n}:")
        rows = answer.count()
        if n == 9:
            print(f"{rows} crash ids, stored in {config.outputs[n]}")
        else:
            answer.show(max(rows, 1), truncate=False)


if __name__ == "__main__":
    main()
