"""Independent DuckDB reference queries for validating the Spark results.

Each query's reference SQL is the file of the same name in the ``sql`` folder next to its module. It reads the input
tables as views, and can use the CTEs in ``plans/sql/books.sql`` and call the macros below as ``@name(a, b)``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_BOOKS_SQL_PATH = Path(__file__).parent / "plans" / "sql" / "books.sql"

_SQL_MACROS = {
    "date": r"""try_cast(nullif(left(regexp_replace(regexp_replace(
        regexp_extract({0}, '(?s)^[\s\v]*(\d{{4}}-\d\d?-\d\d?)([T ].*)?[\s\v]*$', 1)
        || regexp_extract({0}, '^[\s\v]*(\d{{4}}(-\d\d?)?)[\s\v]*$', 1) || '-01-01',
        '-(\d)\b', '-0\1', 'g'), '^-.*', ''), 10), '') AS DATE)""",
    "amount": r"""try_cast(
        regexp_extract({0}, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1) AS DECIMAL(18, 2))""",
    "field": r"""CASE WHEN json_type(line_text, '$.{0}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN regexp_extract(line_text, '"{0}"\s*:\s*([-+.eE0-9]+)', 1)
        ELSE json_extract_string(line_text, '$.{0}') END AS {0}""",
    "total": "coalesce(sum({0}), 0)::DECIMAL(38, 2)",
    "utc_date": "(make_timestamp(epoch_us({0}))::DATE)",
    "bucket": """CASE WHEN {0} > 120 THEN '120+' WHEN {0} > 90 THEN '91-120' WHEN {0} > 60 THEN '61-90'
        WHEN {0} > 30 THEN '31-60' ELSE '0-30' END""",
    # Round quotients half away from zero using integer arithmetic, because DuckDB divides decimals as doubles.
    "percent": """((sign({0}) * sign({1}) * ((abs({0}) * 2000000 + abs({1}) * 100)::HUGEINT
        // nullif((abs({1}) * 200)::HUGEINT, 0)))::DECIMAL(36, 0) * 0.01)::DECIMAL(38, 2)""",
    "mean": "(sign(sum({0})) * ((abs(sum({0})) * 20 + count({0})) // nullif(2 * count({0}), 0)) / 10)::DOUBLE",
}


def statement(select_sql: str) -> str:
    """Build a runnable DuckDB statement from a SELECT by prepending the shared CTEs and expanding macros."""
    sql = f"{_BOOKS_SQL_PATH.read_text(encoding='utf-8')}\nSELECT * FROM (\n{select_sql}\n)"
    return re.sub(
        r"@(\w+)\(([^()]*)\)",
        lambda match: _SQL_MACROS[match[1]].format(*match[2].split(", ")),
        sql,
    )


def get_reference_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return statement(path.read_text(encoding="utf-8")) if path.exists() else None
