"""Ready-made jobs: each takes ``(spark, source)`` and returns a DataFrame.

``source`` is the folder holding one ``<table>.parquet`` dataset per billing
table.  The jobs use the standard parameters below (the operator's default
run); the operators and workflows they call take any parameters.  Jobs that
publish write under ``<spark.checkpoint.dir>/billshift-runs/<run id>`` with a
fresh run id per call.  Reference SQL for DuckDB, where a job's result can be
stated in SQL, lies beside the job modules as ``<job name>.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

# Standard parameters of the registered jobs.
KEYWORD = "SLC"
EXCLUDE_IDS = (3,)
AS_OF = "2026-07-01 00:00:00"
DAYS = 7
SERVER_MIN = 10
SERVER_MAX = 20
TOP_CLIENTS = 10

SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns; ``{other}`` in a file stands for the result of another job."""
    sql = (SQL_DIR / f"{name}.sql").read_text()
    if "plan_limits" in sql:
        limits = (SQL_DIR / "shared" / "plan_limits.sql").read_text()
        sql = re.sub("^WITH ", lambda _: "WITH " + limits, sql, count=1, flags=re.MULTILINE)
    return re.sub(r"\{([a-z_]+)\}", lambda other: f"({reference_sql(other[1])})", sql)


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
