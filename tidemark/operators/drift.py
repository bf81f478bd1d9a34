"""JSON payloads under schema drift: validate, parse, quarantine and widen.

Payloads are parsed once into Spark's VARIANT type, which keeps the JSON
type of every value, so validation is exact: a number sent as text, an array
instead of an object, a truncated document or the text ``null`` are all
caught natively, without Python. Valid payloads are flattened to a declared
set of fields; unknown fields are dropped and absent fields are NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

# JSON value kinds accepted for each declared field type, as named by schema_of_variant.
ACCEPTED_KINDS = {
    "string": ("STRING",),
    "bigint": ("TINYINT", "SMALLINT", "INT", "BIGINT"),
    "double": ("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT"),
    "boolean": ("BOOLEAN",),
}


def payload(col: str | Column) -> Column:
    """The payload as a VARIANT; NULL when it is not one well-formed JSON document.

    The parser stops at the end of the first document and ignores what follows. The
    payload is therefore parsed as the first of two list elements, and counts only if the
    second is the hash of its text: no payload can close the list itself and hold its own hash.
    """
    text = F.col(col) if isinstance(col, str) else col
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text), F.lit("]")))
    return F.when(F.try_variant_get(listed, "$[1]", "bigint") == F.xxhash64(text), F.try_variant_get(listed, "$[0]", "variant"))


def parse_once(df: DataFrame, col: str, name: str = "_v") -> DataFrame:
    """Add the parsed payload as column ``name``, computed once per row.

    The parse sits in a one-element ``explode`` (a Generate node): filters and
    projections above it refer to its output and cannot be rewritten to
    re-parse the text for every field they inspect.
    """
    return df.select("*", F.explode(F.array(payload(col))).alias(name))


def field(v: Column, name: str, type_: str = "variant") -> Column:
    return F.try_variant_get(v, f"$.{name}", type_)


def kind(v: Column, name: str | None = None) -> Column:
    """JSON kind of the document or of one field: OBJECT<...>, STRING, BIGINT, VOID (null), or NULL if absent."""
    target = v if name is None else field(v, name)
    return F.schema_of_variant(target)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def conforms(v: Column, fields: Mapping[str, str], required: Sequence[str] = ()) -> Column:
    """True when ``v`` is an object whose declared fields are absent, null or of their declared type,
    and whose ``required`` fields are present and non-null."""
    ok = is_object(v)
    for name, type_ in fields.items():
        k = kind(v, name)
        accepted = k.isin(*ACCEPTED_KINDS[type_])
        if type_ == "double":
            accepted = accepted | k.startswith("DECIMAL")
        if name in required:
            ok = ok & F.coalesce(accepted, F.lit(False))
        else:
            ok = ok & (k.isNull() | (k == "VOID") | F.coalesce(accepted, F.lit(False)))
    return ok


def parse_fields(v: Column, fields: Mapping[str, str]) -> list[Column]:
    return [field(v, name, type_).alias(name) for name, type_ in fields.items()]


def split_valid(
    df: DataFrame, col: str, fields: Mapping[str, str], required: Sequence[str] = (), keep: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Returns (valid rows flattened to ``keep`` + ``fields``, invalid rows unchanged).

    Both outputs come from one parse; together they hold every input row once.
    """
    tagged = parse_once(df, col).withColumn("_ok", conforms(F.col("_v"), fields, required))
    valid = tagged.where(F.col("_ok")).select(*keep, *parse_fields(F.col("_v"), fields))
    invalid = tagged.where(~F.col("_ok")).drop("_v", "_ok")
    return valid, invalid


def parse_json(df: DataFrame, col: str, schema: StructType | str, keep: Sequence[str] = ()) -> DataFrame:
    """Parse a JSON column with a declared schema and flatten it; missing fields are NULL."""
    return df.select(*keep, F.from_json(F.col(col), schema).alias("_parsed")).select(*keep, "_parsed.*")


#: Types that hold every value of those before them. Text keeps a number in plain digits.
WIDER = ("tinyint", "smallint", "int", "bigint", "decimal(38,18)", "string")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def plain_number(text: Column) -> Column:
    """A number's text in plain digits, without an exponent or zeros at the end of its fraction: 2.50 as 2.5, 1e3 as 1000."""

    def shifted(n: Column) -> Column:
        """The digits with the point moved by the exponent, zeros filled in."""
        digits, point = F.concat(n["whole"], n["fraction"]), F.length(n["whole"]) + n["exponent"]
        left = F.repeat(F.lit("0"), F.greatest(1 - point, F.lit(0)))
        right = F.repeat(F.lit("0"), F.greatest(point - F.length(digits), F.lit(0)))
        filled = F.struct(F.concat(left, digits, right).alias("digits"), F.greatest(point, F.lit(1)).alias("point"))
        return _once(filled, lambda f: F.concat(F.substring(f["digits"], F.lit(1), f["point"]), F.lit("."), F.substring(f["digits"], f["point"] + 1, F.length(f["digits"]))))

    parts = F.struct(F.regexp_extract(text, r"^-?(\d+)", 1).alias("whole"), F.regexp_extract(text, r"\.(\d+)", 1).alias("fraction"),
                     F.regexp_extract(text, r"[eE]([+-]?\d+)$", 1).cast("int").alias("exponent"))
    unsigned = F.when(text.rlike("[eE]"), _once(parts, shifted)).otherwise(F.ltrim(text, F.lit("-")))
    plain = F.regexp_replace(F.regexp_replace(unsigned, r"^0+(?=\d)", ""), r"\.0*$|(\.\d*?)0+$", "$1")
    signed = _once(plain, lambda p: F.when(text.startswith("-") & (p != "0"), F.concat(F.lit("-"), p)).otherwise(p))
    return F.when(text.rlike(r"^-?\d"), signed).otherwise(text)


def common_type(name: str, a: DataType, b: DataType) -> str:
    """The narrower of the types in ``WIDER`` that holds all values of both; other types must be equal."""
    if a == b:
        return a.simpleString()
    if a.simpleString() not in WIDER or b.simpleString() not in WIDER:
        raise TypeError(f"column {name!r} changes type: {a} vs {b}")
    return max(a.simpleString(), b.simpleString(), key=WIDER.index)


def as_type(df: DataFrame, name: str, kind: str) -> Column:
    """Column ``name`` in a type that is at least as wide, values unchanged."""
    text = F.col(name).cast("string")
    if kind == "string" and df.schema[name].dataType.simpleString().startswith("decimal"):
        text = plain_number(text)
    return (text if kind == "string" else F.col(name).cast(kind)).alias(name)


def widen(target: DataFrame, source: DataFrame, types: bool = False) -> tuple[DataFrame, DataFrame]:
    """Give both frames the union of their columns; missing ones become NULL.

    A column present on both sides with different types raises instead of
    silently converting. With ``types`` it gets the common type of both sides (see
    :func:`common_type`), so old and new values stay readable in one table.
    """
    kinds = {f.name: f.dataType.simpleString() for f in [*target.schema, *source.schema]}
    for name in set(target.columns) & set(source.columns):
        a, b = target.schema[name].dataType, source.schema[name].dataType
        if a != b and not types:
            raise TypeError(f"column {name!r} changes type: {a} vs {b}")
        kinds[name] = common_type(name, a, b)

    def fill(df: DataFrame) -> DataFrame:
        return df.select(*[as_type(df, c, kind) if c in df.columns else F.lit(None).cast(kind).alias(c) for c, kind in kinds.items()])

    return fill(target), fill(source)


def evolve_upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str], keep_existing: bool = False, types: bool = False) -> DataFrame:
    """Upsert that adds source-only columns (older rows get NULL).

    By default a source row replaces every column of its key, so a field the
    source stopped sending becomes NULL; with ``keep_existing`` the stored
    value is kept where the source has NULL. ``types`` widens changed types too (see :func:`widen`).
    """
    if target is None:
        return source
    t, s = widen(target, source, types)
    if keep_existing:
        old = t.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in t.columns if c not in keys])
        s = s.join(old, list(keys), "left").select(
            *keys, *[F.coalesce(F.col(c), F.col(f"_old_{c}")).alias(c) for c in t.columns if c not in keys]
        ).select(*t.columns)
    untouched = t.join(s.select(*keys), list(keys), "left_anti")
    return untouched.unionByName(s)
