"""Flatten crew-roster payloads fetched from a web service into one row per person.

A payload is usable when its HTTP status is below 400 and its body is a JSON object holding the
keys ``number`` and ``people``, with ``people`` an array.  Anything else (an error status, an
empty, cut-short or HTML body, a missing key, ``people`` null) falls back to the default roster.
Everything is parsed with Spark's JSON functions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The fallback roster used when the service is unavailable: its head count and (craft, name) pairs.
DEFAULT_NUMBER = 12
DEFAULT_PEOPLE = [
    ("ISS", "Oleg Kononenko"),
    ("ISS", "Nikolai Chub"),
    ("ISS", "Tracy Caldwell Dyson"),
    ("ISS", "Matthew Dominick"),
    ("ISS", "Michael Barratt"),
    ("ISS", "Jeanette Epps"),
    ("ISS", "Alexander Grebenkin"),
    ("ISS", "Butch Wilmore"),
    ("ISS", "Sunita Williams"),
    ("Tiangong", "Li Guangsu"),
    ("Tiangong", "Li Cong"),
    ("Tiangong", "Ye Guangfu"),
]
DEFAULT_GREETING = "Hello! :)"

def _default_people() -> Column:
    return F.array(*[F.struct(F.lit(c).alias("craft"), F.lit(n).alias("name")) for c, n in DEFAULT_PEOPLE])


def whole_object(body: Column) -> Column:
    """The text of the one JSON value that ``body`` is; NULL if it is none or other text follows."""
    # A parser stops after the first value.  With another one behind it in a list, both must be read.
    both = F.from_json(F.concat(F.lit("["), body, F.lit(",0]")), "array<string>")
    return F.when((F.size(both) == 2) & (F.get(both, F.lit(1)) == "0"), F.get(both, F.lit(0)))


def listed_people(roster: Column) -> Column:
    """Craft and name of each element of ``people``, NULL for elements that are no objects."""
    people = F.from_json(roster, "struct<people: array<variant>>")["people"]
    text = lambda x, path: F.try_variant_get(x, path, "string")
    return F.transform(people, lambda x: F.struct(text(x, "$.craft").alias("craft"), text(x, "$.name").alias("name")))


def json_flatten(payloads: DataFrame) -> DataFrame:
    """One row per payload and listed person (position from 0), with the payload's head count.

    ``number`` is taken as given, even when it differs from the list's length.  An empty list
    gives no rows.  ``is_default`` marks rows of the fallback roster.
    """
    has_number = F.array_contains(F.json_object_keys("_roster"), "number")
    ok = F.coalesce((F.col("status") < 400) & has_number & F.col("_listed").isNotNull(), F.lit(False))
    read = payloads.withColumn("_roster", whole_object(F.col("body"))).withColumn("_listed", listed_people(F.col("_roster")))
    with_roster = read.select(
        "payload_id",
        F.when(ok, F.get_json_object("_roster", "$.number").try_cast("int")).otherwise(F.lit(DEFAULT_NUMBER)).alias("number"),
        F.when(ok, F.col("_listed")).otherwise(_default_people()).alias("_people"),
        (~ok).alias("is_default"),
    )
    return with_roster.select(
        "payload_id",
        "number",
        F.posexplode("_people").alias("position", "_person"),
        "is_default",
    ).select(
        "payload_id",
        "number",
        F.col("position").cast("int").alias("position"),
        F.col("_person.craft").alias("craft"),
        F.col("_person.name").alias("name"),
        "is_default",
    )


def roster_messages(payloads: DataFrame, greeting: str = DEFAULT_GREETING) -> DataFrame:
    """One greeting sentence per listed person; a missing name or craft reads 'None'."""
    people = json_flatten(payloads)
    message = F.concat(
        F.coalesce("name", F.lit("None")),
        F.lit(" is currently in space flying on the "),
        F.coalesce("craft", F.lit("None")),
        F.lit("! "),
        F.lit(greeting),
    )
    return people.select("payload_id", "position", message.alias("message"))


# --- DuckDB statements stating the same results over ``roster_payloads``, used by the tests ---


def json_flatten_sql() -> str:
    defaults = ", ".join(f"({i}, '{c}', '{n}')" for i, (c, n) in enumerate(DEFAULT_PEOPLE))
    return f"""
WITH p AS (
  SELECT payload_id, body,
    CASE WHEN coalesce(status < 400 AND json_valid(body), false) THEN
      CASE WHEN json_type(body) = 'OBJECT' THEN
        coalesce(list_contains(json_keys(body), 'number') AND list_contains(json_keys(body), 'people')
                 AND json_type(body, '$.people') = 'ARRAY', false)
      ELSE false END
    ELSE false END AS ok
  FROM roster_payloads),
good AS (SELECT payload_id, TRY_CAST(CASE WHEN ok THEN json_extract_string(body, '$.number') END AS INTEGER) AS number,
                CAST(CASE WHEN ok THEN json_extract(body, '$.people') END AS JSON[]) AS ppl FROM p WHERE ok),
listed AS (SELECT payload_id, number, CAST(i - 1 AS INTEGER) AS position, ppl[i] AS el
           FROM good, range(1, len(ppl) + 1) AS t(i))
SELECT payload_id, number, position, json_extract_string(el, '$.craft') AS craft, json_extract_string(el, '$.name') AS name, false AS is_default FROM listed
UNION ALL
SELECT payload_id, {DEFAULT_NUMBER} AS number, CAST(d.i AS INTEGER), d.craft, d.name, true FROM p, (VALUES {defaults}) AS d(i, craft, name) WHERE NOT ok
"""


def roster_messages_sql(greeting: str = DEFAULT_GREETING) -> str:
    return f"""
SELECT payload_id, position,
       coalesce(name, 'None') || ' is currently in space flying on the ' || coalesce(craft, 'None') || '! ' || '{greeting}' AS message
FROM ({json_flatten_sql()})
"""
