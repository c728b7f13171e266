"""Command line: run a report, a job or a streaming load.

    python -m oeeforge report oee_daily_split <root> [--out PATH] [--show N]
    python -m oeeforge job daily_kpi_refresh <root> <out>
    python -m oeeforge stream stream_unit_bookings <root> <out>
    python -m oeeforge list

A report is written as Parquet to ``--out`` (overwriting it) or shown.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="oeeforge")
    sub = p.add_subparsers(dest="cmd", required=True)
    r = sub.add_parser("report")
    r.add_argument("name")
    r.add_argument("root")
    r.add_argument("--out")
    r.add_argument("--show", type=int, default=20)
    for kind in ("job", "stream"):
        j = sub.add_parser(kind)
        j.add_argument("name")
        j.add_argument("root")
        j.add_argument("out")
    sub.add_parser("list")
    a = p.parse_args(argv)

    from oeeforge.plans import jobs, reports

    if a.cmd == "list":
        print("\n".join(reports.report_names()))
        return 0

    from oeeforge import streaming
    from oeeforge.session import build_session

    spark = build_session()
    if a.cmd == "report":
        df = getattr(reports, a.name)(spark, a.root)
        if a.out:
            df.write.mode("overwrite").parquet(a.out)
        else:
            df.show(a.show, truncate=False)
    elif a.cmd == "job":
        getattr(jobs, a.name)(spark, a.root, a.out).show(truncate=False)
    else:
        getattr(streaming, a.name)(spark, a.root, a.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
