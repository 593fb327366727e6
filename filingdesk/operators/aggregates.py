"""Counts, rankings and activity reports over the raw and staging tables.

All groupings compare text exactly: '' and NULL are separate groups and case matters.  Every
aggregate here is partial before its shuffle, so a hot key (a filer holding a tenth of the rows,
form '4' holding a quarter) is reduced map-side and never lands whole on one reducer.  Rankings
break ties by the group value in byte order with NULL first, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingdesk.functions.rules import EIGHT_DIGITS

# The low-volume figure for a whole table or a single day.
LOW_VOLUME_ROWS = 100


def real_day(c: str | Column) -> Column:
    """The date of a yyyyMMdd text that is 8 digits and a real calendar day, else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(EIGHT_DIGITS), F.try_to_date(col, "yyyyMMdd"))


def row_count(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count(F.lit(1)).alias("n"))


def partition_count(raw: DataFrame) -> DataFrame:
    return raw.groupBy("index_file_date").agg(F.count(F.lit(1)).alias("n"))


def duplicate_count(raw: DataFrame) -> DataFrame:
    """Surplus rows over distinct non-NULL filenames; every NULL filename counts as surplus."""
    return raw.agg((F.count(F.lit(1)) - F.count_distinct("filename")).alias("surplus"))


def form_type_counts(raw: DataFrame) -> DataFrame:
    return raw.groupBy("form_type").agg(F.count(F.lit(1)).alias("c"))


def _by_count(count: str, key: str) -> list[Column]:
    return [F.col(count).desc(), F.col(key).asc_nulls_first()]


def top_form_types(raw: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent form types, by count then form type (byte order, NULL first)."""
    return form_type_counts(raw).orderBy(*_by_count("c", "form_type")).limit(k)


def top_form_types_per_date(raw: DataFrame, k: int = 10) -> DataFrame:
    """For every index day, its k most frequent form types with their rank."""
    counts = raw.groupBy("index_file_date", "form_type").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("index_file_date").orderBy(*_by_count("c", "form_type"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("index_file_date", "rank", "form_type", "c")


def daily_form_activity(staging: DataFrame) -> DataFrame:
    return staging.groupBy("index_file_date", "form_type").agg(F.count(F.lit(1)).alias("filings"))


def form_activity_rollup(staging: DataFrame) -> DataFrame:
    """Filings per month and form type, with month subtotals and a grand total.

    ``level`` ('form', 'month', 'all') tells subtotal rows apart from a NULL form type group.
    """
    monthly = staging.withColumn("month", F.substring("index_file_date", 1, 6))
    rolled = monthly.rollup("month", "form_type").agg(
        F.count(F.lit(1)).alias("filings"), F.grouping_id().alias("_level")
    )
    level = F.when(F.col("_level") == 0, "form").when(F.col("_level") == 1, "month").otherwise("all")
    return rolled.select(level.alias("level"), "month", "form_type", "filings")


def filer_activity(staging: DataFrame) -> DataFrame:
    return staging.groupBy("cik").agg(
        F.count(F.lit(1)).alias("filings"),
        F.count_distinct("form_type").alias("form_types"),
        F.min("index_file_date").alias("first_day"),
        F.max("index_file_date").alias("last_day"),
    )


def top_filers(staging: DataFrame, k: int = 20) -> DataFrame:
    """The k filers with the most staging filings, ranked 1..k."""
    counts = staging.groupBy("cik").agg(F.count(F.lit(1)).alias("filings"))
    top = counts.orderBy(*_by_count("filings", "cik")).limit(k)
    # The ranking window sees at most k rows.
    w = Window.orderBy(*_by_count("filings", "cik"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "cik", "filings")


def relisted_filings(raw: DataFrame) -> DataFrame:
    """Filenames listed under two or more index days."""
    per_name = raw.where(F.col("filename").isNotNull()).groupBy("filename").agg(
        F.count_distinct("index_file_date").alias("days"),
        F.count(F.lit(1)).alias("rows"),
        F.min("index_file_date").alias("first_day"),
        F.max("index_file_date").alias("last_day"),
    )
    return per_name.where(F.col("days") >= 2)


def late_listings(staging: DataFrame, n: int = 5) -> DataFrame:
    """Staging filings listed more than ``n`` days after their filing date (real dates only)."""
    lag = F.datediff(real_day("index_file_date"), real_day("date_filed"))
    dated = staging.withColumn("lag_days", lag.cast("int"))
    return dated.where(F.col("lag_days") > n).select("filename", "cik", "date_filed", "index_file_date", "lag_days")


def filer_name_variants(staging: DataFrame) -> DataFrame:
    """Filers listed under two or more distinct company names, with the names in code point order."""
    pairs = staging.where(F.col("cik").isNotNull() & F.col("company_name").isNotNull()).select("cik", "company_name").distinct()
    grouped = pairs.groupBy("cik").agg(
        F.count(F.lit(1)).alias("variants"), F.array_sort(F.collect_list("company_name")).alias("names")
    )
    return grouped.where(F.col("variants") >= 2)


def missing_index_dates(raw: DataFrame) -> DataFrame:
    """Weekdays between the first and last real index day that have no raw rows."""
    days = raw.select(real_day("index_file_date").alias("d")).where(F.col("d").isNotNull()).distinct()
    span = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).where(F.col("lo").isNotNull())
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    weekdays = calendar.where(~F.dayofweek("d").isin(1, 7))
    gaps = weekdays.join(days, "d", "left_anti")
    return gaps.select(
        F.date_format("d", "yyyyMMdd").alias("index_file_date"), F.date_format("d", "EEEE").alias("weekday")
    )


def low_volume_dates(raw: DataFrame, threshold: int = LOW_VOLUME_ROWS) -> DataFrame:
    return partition_count(raw).where(F.col("n") < threshold)


def volume_forecast(raw: DataFrame, half_life: float = 10.0, band: float = 3.0) -> DataFrame:
    """Forecast the next index day's filings per form type from all index days, recent ones first.

    A day counts half as much as the one ``half_life`` index days after it; a form type absent on a day
    counts 0 there.  ``forecast`` is the weighted mean and ``low``/``high`` the mean minus and plus ``band``
    standard deviations (low floored at 0).  ``last_count`` and ``last_z`` tell how unusual the latest day
    was.  The next day is the next weekday.
    """
    dated = raw.select("form_type", real_day("index_file_date").alias("d")).where(F.col("d").isNotNull())
    counts = dated.groupBy("form_type", "d").agg(F.count(F.lit(1)).alias("c"))
    # One row for each day.
    age = F.row_number().over(Window.orderBy(F.col("d").desc())) - 1
    days = counts.select("d").distinct().withColumn("w", F.pow(F.lit(0.5), age / half_life))
    basis_days, basis, last_day = days.select(F.count(F.lit(1))).scalar(), days.select(F.sum("w")).scalar(), days.select(F.max("d")).scalar()
    per_form = counts.join(F.broadcast(days), "d").groupBy("form_type").agg(
        F.sum(F.col("w") * F.col("c")).alias("total"),
        F.sum(F.col("w") * F.col("c") * F.col("c")).alias("squares"),
        F.max("d").alias("seen_last"),
        F.max_by("c", "d").alias("c_last"),
    )
    joined = per_form.withColumns({"basis_days": basis_days, "basis": basis, "last_day": last_day})
    n = F.col("basis")
    mean = F.col("total") / n
    std = F.sqrt(F.greatest(F.col("squares") / n - mean * mean, F.lit(0.0)))
    last_count = F.when(F.col("seen_last") == F.col("last_day"), F.col("c_last")).otherwise(F.lit(0)).cast("long")
    next_day = F.when(F.dayofweek("last_day") == 6, F.date_add("last_day", 3)).when(
        F.dayofweek("last_day") == 7, F.date_add("last_day", 2)
    ).otherwise(F.date_add("last_day", 1))
    return joined.select(
        "form_type",
        F.date_format(next_day, "yyyyMMdd").alias("next_day"),
        mean.alias("forecast"),
        F.greatest(mean - band * std, F.lit(0.0)).alias("low"),
        (mean + band * std).alias("high"),
        F.col("basis_days").cast("int").alias("basis_days"),
        last_count.alias("last_count"),
        F.when(std > 0, (last_count - mean) / std).otherwise(F.lit(0.0)).alias("last_z"),
    )


# DuckDB statements that state the same results, used by the tests.
ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM filing_raw"

PARTITION_COUNT_SQL = "SELECT index_file_date, CAST(count(*) AS BIGINT) AS n FROM filing_raw GROUP BY index_file_date"

DUPLICATE_COUNT_SQL = "SELECT CAST(count(*) - count(DISTINCT filename) AS BIGINT) AS surplus FROM filing_raw"

FORM_TYPE_COUNTS_SQL = "SELECT form_type, CAST(count(*) AS BIGINT) AS c FROM filing_raw GROUP BY form_type"

TOP_FORM_TYPES_SQL = """
SELECT form_type, CAST(count(*) AS BIGINT) AS c FROM filing_raw GROUP BY form_type
ORDER BY c DESC, form_type ASC NULLS FIRST LIMIT 10
"""

TOP_FORM_TYPES_PER_DATE_SQL = """
WITH c AS (SELECT index_file_date, form_type, CAST(count(*) AS BIGINT) AS c FROM filing_raw GROUP BY ALL)
SELECT index_file_date, CAST(rank AS INTEGER) AS rank, form_type, c FROM (
  SELECT *, row_number() OVER (PARTITION BY index_file_date ORDER BY c DESC, form_type ASC NULLS FIRST) AS rank FROM c)
WHERE rank <= 10
"""

LOW_VOLUME_DATES_SQL = """
SELECT index_file_date, CAST(count(*) AS BIGINT) AS n FROM filing_raw GROUP BY index_file_date HAVING count(*) < 100
"""

RELISTED_FILINGS_SQL = """
SELECT filename, CAST(count(DISTINCT index_file_date) AS BIGINT) AS days, CAST(count(*) AS BIGINT) AS rows,
       min(index_file_date) AS first_day, max(index_file_date) AS last_day
FROM filing_raw WHERE filename IS NOT NULL GROUP BY filename HAVING count(DISTINCT index_file_date) >= 2
"""

_REAL_DAY = "CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN try_strptime({c}, '%Y%m%d')::DATE END"

MISSING_INDEX_DATES_SQL = f"""
WITH d AS (SELECT DISTINCT {_REAL_DAY.format(c="index_file_date")} AS d FROM filing_raw),
v AS (SELECT d FROM d WHERE d IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM v)
SELECT strftime(d, '%Y%m%d') AS index_file_date, dayname(d) AS weekday
FROM cal WHERE isodow(d) <= 5 AND d NOT IN (SELECT d FROM v)
"""


def _on_staging(staging_sql: str, body: str) -> str:
    return f"WITH staging AS ({staging_sql})\n{body}"


def daily_form_activity_sql(staging_sql: str) -> str:
    return _on_staging(staging_sql, "SELECT index_file_date, form_type, CAST(count(*) AS BIGINT) AS filings FROM staging GROUP BY ALL")


def form_activity_rollup_sql(staging_sql: str) -> str:
    return _on_staging(
        staging_sql,
        """
SELECT CASE grouping(month, form_type) WHEN 0 THEN 'form' WHEN 1 THEN 'month' ELSE 'all' END AS level,
       month, form_type, CAST(count(*) AS BIGINT) AS filings
FROM (SELECT substr(index_file_date, 1, 6) AS month, form_type FROM staging)
GROUP BY ROLLUP (month, form_type)
""",
    )


def filer_activity_sql(staging_sql: str) -> str:
    return _on_staging(
        staging_sql,
        """
SELECT cik, CAST(count(*) AS BIGINT) AS filings, CAST(count(DISTINCT form_type) AS BIGINT) AS form_types,
       min(index_file_date) AS first_day, max(index_file_date) AS last_day
FROM staging GROUP BY cik
""",
    )


def top_filers_sql(staging_sql: str, k: int = 20) -> str:
    return _on_staging(
        staging_sql,
        f"""
SELECT CAST(row_number() OVER (ORDER BY filings DESC, cik ASC NULLS FIRST) AS INTEGER) AS rank, cik, filings
FROM (SELECT cik, CAST(count(*) AS BIGINT) AS filings FROM staging GROUP BY cik)
ORDER BY filings DESC, cik ASC NULLS FIRST LIMIT {k}
""",
    )


def late_listings_sql(staging_sql: str, n: int = 5) -> str:
    return _on_staging(
        staging_sql,
        f"""
SELECT filename, cik, date_filed, index_file_date, lag_days FROM (
  SELECT *, CAST(date_diff('day', {_REAL_DAY.format(c="date_filed")}, {_REAL_DAY.format(c="index_file_date")}) AS INTEGER) AS lag_days
  FROM staging)
WHERE lag_days > {n}
""",
    )


def filer_name_variants_sql(staging_sql: str) -> str:
    return _on_staging(
        staging_sql,
        """
SELECT cik, CAST(count(*) AS BIGINT) AS variants, list_sort(list(company_name)) AS names
FROM (SELECT DISTINCT cik, company_name FROM staging WHERE cik IS NOT NULL AND company_name IS NOT NULL)
GROUP BY cik HAVING count(*) >= 2
""",
    )


# --- Activity monitors ----------------------------------------------------------------------

# Suffix that marks an amended form (10-K/A amends a 10-K).
AMENDMENT_SUFFIX = "/A"


def amendment_activity(staging: DataFrame) -> DataFrame:
    """Per month and base form: filings, how many are amendments, and their share.

    The base form drops a trailing '/A', so '10-K' and '10-K/A' count together; the month is the
    first six characters of the index day.  NULL form types are left out.
    """
    form = F.col("form_type")
    amended = form.endswith(AMENDMENT_SUFFIX)
    base = F.when(amended, F.expr(f"substring(form_type, 1, length(form_type) - {len(AMENDMENT_SUFFIX)})")).otherwise(form)
    rows = staging.where(form.isNotNull()).select(
        F.substring("index_file_date", 1, 6).alias("month"), base.alias("base_form"), amended.alias("amended")
    )
    counts = rows.groupBy("month", "base_form").agg(
        F.count(F.lit(1)).alias("filings"), F.count_if("amended").alias("amendments")
    )
    return counts.withColumn("amendment_share", F.col("amendments") / F.col("filings"))


def filer_day_spikes(staging: DataFrame, factor: float = 5.0, min_filings: int = 10) -> DataFrame:
    """Filer-days with at least ``factor`` times the filer's median daily filings (and at least
    ``min_filings``), to spot bulk submissions.

    Filings are first counted per filer and day, so the exact median per filer runs over at most
    one row per index day, however many filings a hot filer has.
    """
    per_day = staging.where(F.col("cik").isNotNull()).groupBy("cik", "index_file_date").agg(F.count(F.lit(1)).alias("filings"))
    usual = per_day.groupBy("cik").agg(F.median("filings").alias("median_filings"), F.count(F.lit(1)).alias("active_days"))
    joined = per_day.join(usual, "cik")
    spikes = joined.where((F.col("filings") >= F.col("median_filings") * factor) & (F.col("filings") >= min_filings))
    return spikes.select(
        "cik", "index_file_date", "filings", F.col("median_filings").cast("double"), F.col("active_days").cast("long")
    )


def amendment_activity_sql(staging_sql: str) -> str:
    return _on_staging(
        staging_sql,
        """
SELECT month, base_form, CAST(count(*) AS BIGINT) AS filings, CAST(count(*) FILTER (WHERE amended) AS BIGINT) AS amendments,
       count(*) FILTER (WHERE amended) / count(*) AS amendment_share
FROM (SELECT substr(index_file_date, 1, 6) AS month, ends_with(form_type, '/A') AS amended,
             CASE WHEN ends_with(form_type, '/A') THEN substr(form_type, 1, length(form_type) - 2) ELSE form_type END AS base_form
      FROM staging WHERE form_type IS NOT NULL)
GROUP BY month, base_form
""",
    )


def filer_day_spikes_sql(staging_sql: str, factor: float = 5.0, min_filings: int = 10) -> str:
    return f"""
WITH staging AS ({staging_sql}),
d AS (SELECT cik, index_file_date, CAST(count(*) AS BIGINT) AS filings FROM staging WHERE cik IS NOT NULL GROUP BY ALL),
u AS (SELECT cik, CAST(median(filings) AS DOUBLE) AS median_filings, CAST(count(*) AS BIGINT) AS active_days FROM d GROUP BY cik)
SELECT cik, index_file_date, filings, median_filings, active_days FROM d JOIN u USING (cik)
WHERE filings >= median_filings * {factor} AND filings >= {min_filings}
"""


def form_amendment_chain(staging: DataFrame) -> DataFrame:
    """Link every amended filing to the latest original filing of the same filer and base form
    filed on or before it (an as-of join), with the days between them.

    Originals are reduced to one row per (filer, base form, filing day), keeping the greatest
    filename, and amendments to their distinct days; the as-of lookup is a window over those rows
    only, so each window group holds at most two rows per calendar day however many filings a
    filer has.  Amendments then meet the lookup on (filer, base form, day).  Rows need a filer,
    a form, a filename and a real yyyyMMdd filing date; an amendment with no earlier original
    keeps NULL links.
    """
    form = F.col("form_type")
    amended = form.endswith(AMENDMENT_SUFFIX)
    base = F.when(amended, F.expr(f"substring(form_type, 1, length(form_type) - {len(AMENDMENT_SUFFIX)})")).otherwise(form)
    dated = staging.select(
        "cik", "filename", "form_type", "date_filed", base.alias("base_form"), amended.alias("amended"), real_day("date_filed").alias("d")
    ).where(F.col("cik").isNotNull() & form.isNotNull() & F.col("filename").isNotNull() & F.col("d").isNotNull())
    originals = dated.where(~F.col("amended")).groupBy("cik", "base_form", "d").agg(F.max("filename").alias("original_filename"))
    amendments = dated.where(F.col("amended"))
    asks = amendments.select("cik", "base_form", "d").distinct()
    events = originals.withColumn("_ask", F.lit(False)).unionByName(
        asks.withColumn("original_filename", F.lit(None).cast("string")).withColumn("_ask", F.lit(True))
    )
    upto = Window.partitionBy("cik", "base_form").orderBy("d", "_ask").rowsBetween(Window.unboundedPreceding, 0)
    lookup = events.select(
        "cik",
        "base_form",
        "d",
        "_ask",
        F.last(F.when(~F.col("_ask"), F.col("d")), ignorenulls=True).over(upto).alias("original_day"),
        F.last("original_filename", ignorenulls=True).over(upto).alias("original_filename"),
    ).where(F.col("_ask")).drop("_ask")
    linked = amendments.join(lookup, ["cik", "base_form", "d"], "left")
    return linked.select(
        "cik",
        "base_form",
        "filename",
        "form_type",
        "date_filed",
        "original_filename",
        F.date_format("original_day", "yyyyMMdd").alias("original_date_filed"),
        F.datediff("d", "original_day").cast("int").alias("days_after_original"),
    )


def form_amendment_chain_sql(staging_sql: str) -> str:
    real = _REAL_DAY.format(c="date_filed")
    return f"""
WITH staging AS ({staging_sql}),
dated AS (
  SELECT cik, filename, form_type, date_filed, ends_with(form_type, '/A') AS amended,
         CASE WHEN ends_with(form_type, '/A') THEN substr(form_type, 1, length(form_type) - 2) ELSE form_type END AS base_form,
         {real} AS d
  FROM staging WHERE cik IS NOT NULL AND form_type IS NOT NULL AND filename IS NOT NULL),
o AS (SELECT cik, base_form, d, max(filename) AS original_filename FROM dated WHERE d IS NOT NULL AND NOT amended GROUP BY ALL),
a AS (SELECT * FROM dated WHERE d IS NOT NULL AND amended)
SELECT a.cik, a.base_form, a.filename, a.form_type, a.date_filed, o.original_filename,
       strftime(o.d, '%Y%m%d') AS original_date_filed, CAST(date_diff('day', o.d, a.d) AS INTEGER) AS days_after_original
FROM a ASOF LEFT JOIN o ON a.cik = o.cik AND a.base_form = o.base_form AND a.d >= o.d
"""


def volume_forecast_sql(half_life: float = 10.0, band: float = 3.0) -> str:
    real = _REAL_DAY.format(c="index_file_date")
    return f"""
WITH dated AS (SELECT form_type, {real} AS d FROM filing_raw),
c AS (SELECT form_type, d, count(*) AS c FROM dated WHERE d IS NOT NULL GROUP BY ALL),
days AS (SELECT d, 0.5::DOUBLE ^ ((row_number() OVER (ORDER BY d DESC) - 1) / {half_life}::DOUBLE) AS w FROM (SELECT DISTINCT d FROM c)),
basis AS (SELECT count(*) AS basis_days, sum(w) AS basis, max(d) AS last_day FROM days),
f AS (SELECT form_type, sum(w * c) AS total, sum(w * c * c) AS squares, max(d) AS seen_last, arg_max(c, d) AS c_last FROM c JOIN days USING (d) GROUP BY form_type),
s AS (
  SELECT f.*, basis_days, last_day, total / basis AS mean,
         sqrt(greatest(squares / basis - (total / basis) ^ 2, 0.0)) AS std,
         CAST(CASE WHEN seen_last = last_day THEN c_last ELSE 0 END AS BIGINT) AS last_count
  FROM f, basis)
SELECT form_type,
       strftime(CASE isodow(last_day) WHEN 5 THEN last_day + 3 WHEN 6 THEN last_day + 2 ELSE last_day + 1 END, '%Y%m%d') AS next_day,
       mean AS forecast, greatest(mean - {band} * std, 0.0) AS low, mean + {band} * std AS high,
       CAST(basis_days AS INTEGER) AS basis_days, last_count,
       CASE WHEN std > 0 THEN (last_count - mean) / std ELSE 0.0 END AS last_z
FROM s
"""
