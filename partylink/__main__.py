"""Command line: run one matching job over two party lists and write its TSV folder.

    python -m partylink ROOT {organizations,persons} OUT [--master local[*]]
    python -m partylink LEFT.jsonl.gz {organizations,persons} OUT --right-lines RIGHT.jsonl.gz

Each run writes a new run folder below OUT (readers take the newest complete
one) and prints the match count and the two conflict reports.
"""

from __future__ import annotations

import argparse

from partylink.plans.runs import JOBS, delivered_lists, run_matching_job, stored_lists
from partylink.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="partylink", description=__doc__.splitlines()[0])
    parser.add_argument("root", help="folder holding left_parties.parquet and right_parties.parquet, "
                        "or the left list's JSON Lines if --right-lines is given")
    parser.add_argument("--right-lines", help="the right list's JSON Lines, a file or a folder, gzipped or not")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("out", help="output folder; each run adds a run folder of tab-separated matches")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]; default from spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"partylink-{args.job}")
    lists = delivered_lists(spark, args.root, args.right_lines) if args.right_lines else stored_lists(spark, args.root)
    report = run_matching_job(lists, args.job, args.out)
    print(f"{args.job} matches: {report.matches.count()}, written to {report.folder}")
    print("left ids matched to several right ids:")
    report.conflicts_by_left.orderBy("uk_id").show(50, truncate=False)
    print("right ids matched to several left ids:")
    report.conflicts_by_right.orderBy("ofac_id").show(50, truncate=False)


if __name__ == "__main__":
    main()
