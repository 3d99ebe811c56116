"""Run one job from the command line.

    spark-submit --py-files sparkrec.zip sparkrec/__main__.py JOB DATA_DIR [OUTPUT]
    python -m sparkrec JOB DATA_DIR [OUTPUT]            (local runs)

``DATA_DIR`` holds the input tables as ``<name>.parquet``.  With ``OUTPUT`` the job
writes its published files there (CSV predictions, clean and quarantine tables, ...);
otherwise its result is written as Parquet to ``<spark.checkpoint.dir>/sparkrec/...``.

``--ratings`` and ``--requests`` (CSV: user_id,business_id,stars) and ``--reviewers`` and
``--businesses`` (JSON lines) are first loaded into ``DATA_DIR`` as tables it lacks.
"""

from __future__ import annotations

import argparse
import inspect

from sparkrec.plans import exports, features, models, neighborhood, profiles, ratings, reports, requests, similarity
from sparkrec.session import build_session, run_dir
from sparkrec.sources.csv_io import load_files

MODULES = [exports, ratings, requests, neighborhood, similarity, features, models, reports, profiles]
FILE_INPUTS = ["ratings", "requests", "reviewers", "businesses"]


def jobs() -> dict:
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="sparkrec")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir")
    parser.add_argument("output", nargs="?")
    for table in FILE_INPUTS:
        parser.add_argument(f"--{table}")
    args = parser.parse_args(argv)
    spark = build_session()
    load_files(spark, args.data_dir, **{table: getattr(args, table) for table in FILE_INPUTS})
    fn = registry[args.job]
    publishes = {"output_path", "output_dir", "model_path"} & set(inspect.signature(fn).parameters)
    if args.output and publishes:
        fn(spark, args.data_dir, **{publishes.pop(): args.output})
    else:
        df = fn(spark, args.data_dir)
        df.write.mode("overwrite").parquet(args.output or run_dir(spark, args.job))


if __name__ == "__main__":
    main()
