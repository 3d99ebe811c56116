"""Parse the raw JSON lines of business profile changes.

Each line is parsed once with ``try_parse_json`` into a VARIANT, and every profile key
is typed by ``schema_of_variant``: a key takes its value only when its JSON type fits
the column (strings for text, any number for coordinates and stars, integers for
counts, an object for attributes).  This keeps ``"stars": "4.5"`` (a string) apart
from ``"stars": 4.5`` and a JSON ``null`` apart from an absent key, which a schema-
driven ``from_json`` cannot.  Everything runs in the JVM; no Python touches a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.sources.schemas import ATTRIBUTE_KEYS

TEXT_KEYS = ["name", "address", "city", "state", "postal_code", "categories"]
NUMBER_KEYS = ["latitude", "longitude", "stars"]
INTEGER_KEYS = {"review_count": "bigint", "is_open": "int"}
PROFILE_KEYS = sorted(TEXT_KEYS + NUMBER_KEYS + list(INTEGER_KEYS) + ["attributes"])

_INT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_NUM_TYPES = _INT_TYPES + ["FLOAT", "DOUBLE"]


def _member(v: F.Column, path: str) -> F.Column:
    return F.variant_get(v, path, "variant")


def _type(v: F.Column, path: str) -> F.Column:
    """JSON type of a member (``VOID`` for JSON null), null when the key is absent."""
    return F.schema_of_variant(_member(v, path))


def _is_number(t: F.Column) -> F.Column:
    return t.isin(_NUM_TYPES) | t.startswith("DECIMAL")


def _fits(key: str, t: F.Column) -> F.Column:
    if key in TEXT_KEYS:
        return t == "STRING"
    if key in NUMBER_KEYS:
        return _is_number(t)
    if key in INTEGER_KEYS:
        return t.isin(_INT_TYPES)
    return t.startswith("OBJECT")


def _value(v: F.Column, key: str) -> F.Column:
    path = f"$.{key}"
    t = _type(v, path)
    if key in TEXT_KEYS:
        return F.when(_fits(key, t), F.variant_get(v, path, "string"))
    if key in NUMBER_KEYS:
        return F.when(_fits(key, t), F.try_variant_get(v, path, "double"))
    if key in INTEGER_KEYS:
        return F.when(_fits(key, t), F.try_variant_get(v, path, INTEGER_KEYS[key]))
    fields = []
    for k in ATTRIBUTE_KEYS:
        sub = f"$.attributes.{k}"
        fields.append(F.when(_type(v, sub) == "STRING", F.variant_get(v, sub, "string")).alias(k))
    return F.when(_fits(key, t), F.struct(*fields))


def classify_feed(feed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Feed rows (one per feed_id) with the parsed variant ``_v`` and a ``reason``.

    ``reason`` is null for a well-formed change, else 'not_json', 'not_object' or
    'missing_business_id'.  Streams pass ``dedupe=False``: their merge is idempotent,
    so repeated lines need no unbounded de-duplication state.
    """
    # A line that repeats a key is still JSON; the last value counts.
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores what follows the first value.  Inside a list and inside an object, a
    # line cannot end both early and hide the rest.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("line"), F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), F.col("line"), F.lit("}")))
    one = F.try_variant_get(listed, "$[1]", "variant").isNull() & named.isNotNull()
    rows = (feed.dropDuplicates(["feed_id"]) if dedupe else feed).withColumn("_v", F.when(one, F.try_variant_get(listed, "$[0]", "variant")))
    top = F.schema_of_variant(F.col("_v"))
    bid_type = _type(F.col("_v"), "$.business_id")
    bid = F.variant_get(F.col("_v"), "$.business_id", "string")
    reason = (
        F.when(F.col("_v").isNull(), F.lit("not_json"))
        .when(~top.startswith("OBJECT"), F.lit("not_object"))
        .when(~F.coalesce((bid_type == "STRING") & (F.length(bid) > 0), F.lit(False)), F.lit("missing_business_id"))
    )
    return rows.withColumn("reason", reason)


def parse_business_feed(feed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed change rows, one per feed_id of a well-formed line."""
    ok = classify_feed(feed, dedupe).where(F.col("reason").isNull())
    v = F.col("_v")
    present = F.array_sort(
        F.array_compact(
            F.array(
                *[
                    F.when(_fits(k, _type(v, f"$.{k}")) | (_type(v, f"$.{k}") == "VOID"), F.lit(k))
                    for k in PROFILE_KEYS
                ]
            )
        )
    )
    cols = [_value(v, k).alias(k) for k in ["name", "address", "city", "state", "postal_code", "latitude", "longitude", "stars", "review_count", "is_open", "attributes", "categories"]]
    return ok.select(
        "feed_id",
        "received_at",
        F.variant_get(v, "$.business_id", "string").alias("business_id"),
        *cols,
        present.alias("keys_present"),
    )


def quarantined_business_feed(feed: DataFrame, dedupe: bool = True) -> DataFrame:
    return classify_feed(feed, dedupe).where(F.col("reason").isNotNull()).select("feed_id", "received_at", "line", "reason")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_KEY_TYPE = "json_type(line, '$.{0}')"


def _sql_fits(key: str) -> str:
    t = _KEY_TYPE.format(key)
    if key in TEXT_KEYS:
        return f"{t} = 'VARCHAR'"
    if key in NUMBER_KEYS:
        return f"{t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
    if key in INTEGER_KEYS:
        return f"{t} IN ('BIGINT', 'UBIGINT')"
    return f"{t} = 'OBJECT'"


def _sql_value(key: str) -> str:
    if key in TEXT_KEYS:
        return f"CASE WHEN {_sql_fits(key)} THEN line ->> '$.{key}' END AS {key}"
    if key in NUMBER_KEYS:
        return f"CASE WHEN {_sql_fits(key)} THEN CAST(line ->> '$.{key}' AS DOUBLE) END AS {key}"
    if key in INTEGER_KEYS:
        typ = "BIGINT" if INTEGER_KEYS[key] == "bigint" else "INTEGER"
        return f"CASE WHEN {_sql_fits(key)} THEN CAST(line ->> '$.{key}' AS {typ}) END AS {key}"
    fields = ", ".join(
        f"{k} := CASE WHEN json_type(line, '$.attributes.{k}') = 'VARCHAR' THEN line ->> '$.attributes.{k}' END"
        for k in ATTRIBUTE_KEYS
    )
    return f"CASE WHEN {_sql_fits(key)} THEN struct_pack({fields}) END AS attributes"


CLASSIFIED_FEED_SQL = """
SELECT feed_id, received_at, line,
  CASE WHEN NOT json_valid(line) OR trim(line) = '' THEN 'not_json'
       WHEN json_type(line) <> 'OBJECT' THEN 'not_object'
       WHEN coalesce(json_type(line, '$.business_id') = 'VARCHAR' AND length(line ->> '$.business_id') > 0, false) = false
            THEN 'missing_business_id' END AS reason
FROM (SELECT DISTINCT feed_id, received_at, line FROM business_feed) f
"""

PARSE_BUSINESS_FEED_SQL = (
    "SELECT feed_id, received_at, line ->> '$.business_id' AS business_id, "
    + ", ".join(_sql_value(k) for k in ["name", "address", "city", "state", "postal_code", "latitude", "longitude", "stars", "review_count", "is_open", "attributes", "categories"])
    + ", list_sort(list_filter(["
    + ", ".join(f"CASE WHEN {_sql_fits(k)} OR {_KEY_TYPE.format(k)} = 'NULL' THEN '{k}' END" for k in PROFILE_KEYS)
    + "], lambda x: x IS NOT NULL)) AS keys_present\n"
    + f"FROM ({CLASSIFIED_FEED_SQL}) c WHERE reason IS NULL"
)

QUARANTINED_BUSINESS_FEED_SQL = f"""
SELECT feed_id, received_at, line, reason FROM ({CLASSIFIED_FEED_SQL}) c WHERE reason IS NOT NULL
"""
