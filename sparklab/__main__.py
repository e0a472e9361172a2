"""Run one job from the command line.

    python -m sparklab students.cleaned_scores_by_class /data/course --show 20
    python -m sparklab logs.log_levels_by_host /data/course --out /shared/reports/levels_by_host

The job is ``<module>.<function>`` of ``sparklab.plans`` (or ``streaming.<module>.<function>``);
the result is shown, or written as Parquet to ``--out`` (which must not exist yet).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    module, _, function = name.rpartition(".")
    package = "sparklab." + module if module.startswith("streaming") else "sparklab.plans." + module
    return getattr(importlib.import_module(package), function)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sparklab", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function>, e.g. students.cleaned_scores_by_class")
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"sparklab {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
