"""Command line: ``python -m pubtrace.cli <command> --data DIR --out DIR``.

Commands: ``build`` (stage tables, resumable), ``publish`` (headed CSV of the database),
``export`` (report files), ``query NAME`` (print a job's result).
"""

from __future__ import annotations

import argparse

from pubtrace import queries
from pubtrace.plans import build, exports
from pubtrace.plans.study import Study
from pubtrace.session import get_session
from pubtrace.sources.files import fingerprint
from pubtrace.sources.tables import SCHEMAS, StudyInputs


def main(argv=None) -> None:
    """Parse the command line and run one command."""
    parser = argparse.ArgumentParser(prog="pubtrace")
    parser.add_argument("command", choices=["build", "publish", "export", "query"])
    parser.add_argument("name", nargs="?", help="job name for 'query'")
    parser.add_argument("--data", required=True, help="folder with the six input tables")
    parser.add_argument("--csv", action="store_true", help="the folder holds the CSV files as received, manual results by date")
    parser.add_argument("--out", help="output folder (build, publish, export)")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = get_session(master=args.master)
    study = Study(StudyInputs.from_received_files(spark, args.data)) if args.csv else Study.load(spark, args.data)
    if args.command == "build":
        # Stages are kept apart by their input files, so a later build never takes up those of other inputs.
        files = [args.data] if args.csv else [f"{args.data}/{name}.parquet" for name in SCHEMAS]
        root = f"{args.out}/{fingerprint(spark, files)}"
        build.build_database(spark, study.inputs, root, study.config).show()
        print(root)
    elif args.command == "publish":
        trials = study.deduplicated_trials.drop(*build.NUMBERED_SLOT_COLUMNS)
        build.publish_tables(spark, trials, study.deduplicated_registrations, study.deduplicated_results,
                             args.out).show()
    elif args.command == "export":
        for name, path in exports.write_report_files(study, args.out).items():
            print(f"{name}\t{path}")
    else:
        getattr(queries, args.name)(spark, args.data).show(50, truncate=False)


if __name__ == "__main__":
    main()
