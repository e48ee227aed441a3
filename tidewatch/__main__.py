"""Command line: run one plan over a folder of table files.

    python -m tidewatch list
    python -m tidewatch run NAME TABLE_FOLDER [OUTPUT_FOLDER]

Without an output folder the result is shown; with one it is written as Parquet,
partitioned by run when the result has a ``run_id`` column.
"""

from __future__ import annotations

import sys

from tidewatch.plans.catalog import PLAN_NAMES, plan
from tidewatch.session import build_session
from tidewatch.sinks.tables import write_report


def main(argv: list[str]) -> int:
    if not argv or argv[0] not in ("list", "run"):
        print(__doc__)
        return 2
    if argv[0] == "list":
        print("\n".join(PLAN_NAMES))
        return 0
    if len(argv) < 3:
        print(__doc__)
        return 2
    name, folder = argv[1], argv[2]
    spark = build_session(app=f"tidewatch-{name}")
    df = plan(name)(spark, folder)
    if len(argv) > 3:
        write_report(df, argv[3])
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
