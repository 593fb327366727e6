"""Parse index lines into filing records.

A line becomes a record when it splits on pipes into at least five fields; the first five, trimmed
of Unicode white space, are the record.  There is no quoting, so a pipe inside a company name
shifts the later fields, and the data-quality rules report such rows later.  Header lines are
dropped wherever they appear.  Every step is a native column expression: parsing needs no
shuffle and runs in the scan's tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingdesk.functions.clock import ntz
from filingdesk.functions.rules import FILENAME_PREFIX
from filingdesk.functions.text import PIPE, count_pipes, field, is_header, is_record, pipe_parts, unicode_trim
from filingdesk.schema import RAW_COLUMNS, RECORD_COLUMNS

_PARTS = "_parts"


def _with_parts(lines: DataFrame, line: str) -> DataFrame:
    return lines.withColumn(_PARTS, pipe_parts(line))


def record_filter(lines: DataFrame, line: str = "line") -> DataFrame:
    """Keep lines with at least four pipes (five or more fields); columns unchanged."""
    return lines.where(count_pipes(line) >= 4)


def split_fields(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Name the first five pipe-separated fields of each record line, untrimmed."""
    keep = ["source_key", "line_no"] if keep is None else keep
    parts = _with_parts(record_filter(lines, line), line)
    return parts.select(*keep, *[field(F.col(_PARTS), i).alias(c) for i, c in enumerate(RECORD_COLUMNS)])


def drop_header(lines: DataFrame, line: str = "line") -> DataFrame:
    """Keep record lines that are not headers; columns unchanged."""
    parts = _with_parts(record_filter(lines, line), line)
    return parts.where(~is_header(F.col(_PARTS))).drop(_PARTS)


def trim_fields(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """The five fields of each record line, trimmed of Unicode white space ('' stays '')."""
    keep = ["source_key", "line_no"] if keep is None else keep
    parts = _with_parts(record_filter(lines, line), line)
    return parts.select(*keep, *[unicode_trim(field(F.col(_PARTS), i)).alias(c) for i, c in enumerate(RECORD_COLUMNS)])


def records(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Full parse: record lines, headers dropped, five trimmed fields, plus ``keep`` columns."""
    keep = ["index_file_date", "line_no"] if keep is None else keep
    parts = _with_parts(lines, line).where(is_record(F.col(_PARTS)) & ~is_header(F.col(_PARTS)))
    return parts.select(*keep, *[unicode_trim(field(F.col(_PARTS), i)).alias(c) for i, c in enumerate(RECORD_COLUMNS)])


def stamp_lineage(recs: DataFrame, loaded_at: dt.datetime | str | Column, day: str | Column = "index_file_date") -> DataFrame:
    """Give records one load time for the whole load and the day of their file; raw column order."""
    stamp = loaded_at if isinstance(loaded_at, Column) else ntz(loaded_at)
    day_col = F.col(day) if isinstance(day, str) else day
    return recs.withColumns({"loaded_at": stamp, "index_file_date": day_col}).select(RAW_COLUMNS)


def parse_lines(lines: DataFrame, loaded_at: dt.datetime | str | Column, line: str = "line") -> DataFrame:
    """Landed lines (``index_file_date``, ``line_no``, ``line``) to raw rows."""
    return stamp_lineage(records(lines, line), loaded_at)


def recover_piped_names(lines: DataFrame, keep: list[str]) -> DataFrame:
    """The filings of lines whose company name holds pipes, which shift the later fields.

    The path of a filing is known by its beginning.  It is searched from the fifth field on, and the form
    and filing date are the two fields before it; what is left between them and the first field is the
    name.  Lines whose path is the fifth field are in order and give no row, as do headers.
    """
    raw = F.split("line", PIPE, -1)
    found = lines.where((count_pipes("line") > 4) & F.contains("line", F.lit(FILENAME_PREFIX))).withColumn(_PARTS, raw)
    paths = F.transform(F.slice(_PARTS, F.lit(5), F.size(_PARTS)), lambda x: unicode_trim(x).startswith(FILENAME_PREFIX))
    found = found.withColumn("_at", F.array_position(paths, True).cast("int") + 4).where((F.col("_at") > 5) & ~is_header(F.col(_PARTS)))
    before = lambda n: unicode_trim(F.get(_PARTS, F.col("_at") - 1 - n))
    name = unicode_trim(F.array_join(F.slice(_PARTS, F.lit(2), F.col("_at") - 4), "|"))
    return found.select(*keep, unicode_trim(F.get(_PARTS, F.lit(0))).alias("cik"), name.alias("company_name"), before(2).alias("form_type"), before(1).alias("date_filed"), before(0).alias("filename"))


def reject_reason(line: str | Column = "line") -> Column:
    """Why a line yields no record: 'no_pipe', 'short', 'header', or NULL for a record."""
    c = F.col(line) if isinstance(line, str) else line
    pipes = count_pipes(c)
    return (
        F.when(pipes == 0, F.lit("no_pipe"))
        .when(pipes < 4, F.lit("short"))
        .when(is_header(pipe_parts(c)), F.lit("header"))
    )


def parse_rejects(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every line the parser drops, with its reason; other columns copied."""
    return lines.withColumn("reason", reject_reason(line)).where(F.col("reason").isNotNull())


# --- DuckDB statements stating the same results over ``index_lines``, used by the tests --------


def _ws_literal() -> str:
    from filingdesk.functions.text import WHITESPACE

    return "'" + WHITESPACE.replace("'", "''") + "'"


def _split_cte(where: str = "TRUE") -> str:
    ws = _ws_literal()
    return f"""
WITH s AS (SELECT *, string_split(line, '|') AS p FROM index_lines),
r AS (SELECT *, len(p) >= 5 AS is_rec,
             len(p) >= 5 AND lower(trim(p[1], {ws})) = 'cik' AND lower(trim(p[2], {ws})) = 'company name' AS is_head
      FROM s WHERE {where})
"""


RECORD_FILTER_SQL = "SELECT source_key, index_file_date, line_no, line FROM index_lines WHERE len(string_split(line, '|')) >= 5"

SPLIT_FIELDS_SQL = (
    _split_cte()
    + "SELECT source_key, line_no, p[1] AS cik, p[2] AS company_name, p[3] AS form_type, p[4] AS date_filed, p[5] AS filename FROM r WHERE is_rec"
)

DROP_HEADER_SQL = _split_cte() + "SELECT source_key, index_file_date, line_no, line FROM r WHERE is_rec AND NOT is_head"


def _trimmed(i: int) -> str:
    return f"trim(p[{i}], {_ws_literal()})"


TRIM_FIELDS_SQL = (
    _split_cte()
    + f"SELECT source_key, line_no, {_trimmed(1)} AS cik, {_trimmed(2)} AS company_name, {_trimmed(3)} AS form_type, "
    f"{_trimmed(4)} AS date_filed, {_trimmed(5)} AS filename FROM r WHERE is_rec"
)


def records_sql(loaded_at: str, where: str = "TRUE") -> str:
    return (
        _split_cte(where)
        + f"SELECT {_trimmed(1)} AS cik, {_trimmed(2)} AS company_name, {_trimmed(3)} AS form_type, {_trimmed(4)} AS date_filed, "
        f"{_trimmed(5)} AS filename, TIMESTAMP '{loaded_at}' AS loaded_at, index_file_date, line_no FROM r WHERE is_rec AND NOT is_head"
    )


PARSE_REJECTS_SQL = (
    _split_cte()
    + """SELECT source_key, index_file_date, line_no, line,
       CASE WHEN len(p) = 1 THEN 'no_pipe' WHEN len(p) < 5 THEN 'short' ELSE 'header' END AS reason
FROM r WHERE NOT is_rec OR is_head"""
)


def replace_partition_sql(loaded_at: str) -> str:
    new = records_sql(loaded_at, "length(index_file_date) = 8")
    return f"""
WITH new AS ({new}),
d AS (SELECT DISTINCT index_file_date FROM index_lines WHERE length(index_file_date) = 8)
SELECT cik, company_name, form_type, date_filed, filename, loaded_at, index_file_date, line_no
FROM filing_raw WHERE index_file_date NOT IN (SELECT index_file_date FROM d)
UNION ALL
SELECT * FROM new
"""
