"""Declared schema of the near-Earth-object feed and the column expressions that
validate and convert one feed object.

The schema is never inferred: inference would turn every date key into its own
struct field. Numeric leaves are declared as strings, because the feed sends them
either as JSON numbers or as numeric strings; a string field receives both (a JSON
number arrives as its literal text) and the value is converted with Spark's cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

APPROACH_DDL = "struct<relative_velocity:struct<kilometers_per_second:string>,miss_distance:struct<kilometers:string>>"


def _object(approach: str) -> str:
    return (
        "struct<"
        "id:string,"
        "name:string,"
        "is_potentially_hazardous_asteroid:string,"
        "estimated_diameter:struct<kilometers:struct<"
        "estimated_diameter_min:string,estimated_diameter_max:string>>,"
        f"close_approach_data:array<{approach}>"
        ">"
    )


# One object of a date list; only the fields the approach table needs. The second form leaves its
# approaches as raw text.
OBJECT_DDL = _object(APPROACH_DDL)
RAW_APPROACHES_DDL = _object("string")

# Set where a value does not fit the declared types.
CORRUPT = "_corrupt_record"


def _envelope(date_map: str) -> str:
    return f"struct<response:struct<near_earth_objects:{date_map}>,whole:boolean,{CORRUPT}:string>"


# The envelope with typed objects, with each day as raw JSON text, and with the whole date map
# as raw text (for landing every field).
ENVELOPE_DDL = _envelope(f"map<string,array<{OBJECT_DDL}>>")
DAYS_ENVELOPE_DDL = _envelope("map<string,string>")
RAW_ENVELOPE_DDL = _envelope("string")
ITEMS_DDL = f"array<struct<pos:int,raw:string,o:{OBJECT_DDL}>>"

JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}

# Date keys are year-month-day with optional zero padding ("2021-3-7").
DATE_KEY_FORMAT = "yyyy-M-d"

# Numbers as the feed may write them. Spark's cast also takes Java's own forms ("1f", "0x1p3").
NUMBER = r"(?i)^\s*[+-]?(\d+\.?\d*(e[+-]?\d+)?|\.\d+(e[+-]?\d+)?|nan|inf|infinity)\s*$"

# Validation reasons, in the order they are checked. The first three reject a
# whole response; the others concern one date key or one object.
RESPONSE_REASONS = ("status", "unparsable", "no_envelope")
ITEM_REASONS = ("bad_date_key", "no_approach", "missing_path", "bad_id", "bad_number")
REASONS = RESPONSE_REASONS + ITEM_REASONS

APPROACH_COLUMNS = (
    "id",
    "name",
    "is_potentially_hazardous_asteroid",
    "estimated_diameter_min_km",
    "estimated_diameter_max_km",
    "relative_velocity_km_sec",
    "miss_distance_km",
    "searching_date",
)
APPROACH_TYPES = ("bigint", "string", "boolean", "double", "double", "double", "double", "date")


def parse_envelope(body: Column, status: Column, ddl: str = ENVELOPE_DDL) -> Column:
    """Parse a response body against a declared envelope, only for status 200.

    Spark's parser stops after the first JSON value. The body is therefore parsed as one
    member of an object whose last member, ``whole``, is only reached when nothing but
    that one value stands in the body.
    """
    framed = F.concat(F.lit('{"response":'), body, F.lit(',"whole":true}'))
    return F.when(status == 200, F.from_json(framed, ddl, JSON_OPTIONS))


def _with_first_approach(o: Column) -> Column:
    """The object with its first approach alone, parsed. Nothing in a later one can spoil it."""
    texts = o["close_approach_data"]
    first = F.from_json(F.get(texts, 0), APPROACH_DDL)
    none = F.array().cast(f"array<{APPROACH_DDL}>")
    return o.withField("close_approach_data", F.when(F.size(texts) > 0, F.array(first)).when(F.size(texts) == 0, none))


def day_items(day: Column) -> Column:
    """The items of one day's raw text: position, raw text and parsed object ``o``.

    An item that is no object has a null ``o`` or one without fields. A day that is no
    list is one such item; a null day has none.
    """
    listed = F.transform(
        F.from_json(day, "array<string>"),
        lambda raw, pos: F.struct(pos.cast("int").alias("pos"), raw.alias("raw"), F.from_json(raw, RAW_APPROACHES_DDL).alias("o")),
    )
    listed = F.transform(listed, lambda i: F.struct(i["pos"].alias("pos"), i["raw"].alias("raw"), _with_first_approach(i["o"]).alias("o")))
    no_list = F.array(F.struct(F.lit(0).alias("pos"), day.alias("raw"), F.lit(None).cast(OBJECT_DDL).alias("o")))
    return F.when(day.isNull(), F.array().cast(ITEMS_DDL)).otherwise(F.coalesce(listed, no_list))


def date_map(doc: Column, body: Column) -> Column:
    """The date map of a parsed envelope, null when there is none.

    One value of another type than declared makes Spark give up the whole map; such a
    body is parsed again item by item, so only the odd item lacks its fields.
    """
    days = parse_envelope(body, F.lit(200), DAYS_ENVELOPE_DDL)["response"]["near_earth_objects"]
    by_item = F.transform_values(days, lambda _, day: day_items(day)["o"])
    return F.when(doc[CORRUPT].isNull(), doc["response"]["near_earth_objects"]).when(doc["whole"], by_item)


def response_reason(status: Column, whole: Column, neo: Column) -> Column:
    """Whole-response failure reason, or null when the date map ``neo`` is usable.

    A body that is not one JSON value is 'unparsable'; a JSON value without a
    ``near_earth_objects`` object is 'no_envelope'.
    """
    return (
        F.when(status != 200, F.lit("status"))
        .when(~F.coalesce(whole, F.lit(False)), F.lit("unparsable"))
        .when(neo.isNull(), F.lit("no_envelope"))
    )


def to_double(text: Column) -> Column:
    """A numeric leaf's value; null when its text is not a number."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def parse_date_key(key: Column) -> Column:
    """The searching date of a date key; null when the key is not a real date."""
    return F.try_to_date(key, DATE_KEY_FORMAT)


def _first_approach(o: Column) -> Column:
    return F.get(o["close_approach_data"], 0)


def object_leaves(o: Column) -> dict[str, Column]:
    """The raw text of the four numeric leaves of one object."""
    km = o["estimated_diameter"]["kilometers"]
    first = _first_approach(o)
    return {
        "estimated_diameter_min_km": km["estimated_diameter_min"],
        "estimated_diameter_max_km": km["estimated_diameter_max"],
        "relative_velocity_km_sec": first["relative_velocity"]["kilometers_per_second"],
        "miss_distance_km": first["miss_distance"]["kilometers"],
    }


def object_reason(o: Column) -> Column:
    """First failure reason of one feed object, or null when it converts cleanly.

    A leaf that is absent or JSON null counts as a missing path; a present leaf
    that does not cast counts as a bad number.
    """
    cad = o["close_approach_data"]
    leaves = list(object_leaves(o).values())
    missing = leaves[0].isNull()
    bad_number = to_double(leaves[0]).isNull()
    for leaf in leaves[1:]:
        missing = missing | leaf.isNull()
        bad_number = bad_number | to_double(leaf).isNull()
    return (
        F.when(cad.isNull() | (F.size(cad) == 0), F.lit("no_approach"))
        .when(missing, F.lit("missing_path"))
        .when(o["id"].try_cast("long").isNull(), F.lit("bad_id"))
        .when(bad_number, F.lit("bad_number"))
    )


def object_is_valid(o: Column) -> Column:
    return object_reason(o).isNull()


def date_list_is_valid(key: Column, objects: Column) -> Column:
    """A date key parses and every object under it converts."""
    any_bad = F.coalesce(F.exists(objects, lambda o: ~object_is_valid(o)), F.lit(False))
    return parse_date_key(key).isNotNull() & ~any_bad


def map_is_valid(neo: Column) -> Column:
    """Every date list of the map is valid; evaluated inside the row, no shuffle."""
    return F.forall(F.map_entries(neo), lambda e: date_list_is_valid(e["key"], e["value"]))


def approach_columns(o: Column, date_key: Column) -> list[Column]:
    """The eight typed approach columns of one valid object."""
    leaves = object_leaves(o)
    return [
        o["id"].try_cast("long").alias("id"),
        o["name"].alias("name"),
        o["is_potentially_hazardous_asteroid"].try_cast("boolean").alias(
            "is_potentially_hazardous_asteroid"
        ),
        *[to_double(leaves[c]).alias(c) for c in APPROACH_COLUMNS[3:7]],
        parse_date_key(date_key).alias("searching_date"),
    ]
