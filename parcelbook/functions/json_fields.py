"""Typed access to top-level fields of a JSON payload.

A payload is parsed once into Spark's VARIANT type, which keeps the JSON
type of every value. That lets a rule tell a JSON string from a number,
read money exactly as a decimal (never through a double), and accept a
number written as text where the feed tolerates it.

Missing field -> SQL NULL kind; JSON null -> kind 'VOID'.
"""

from __future__ import annotations

import json
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parcelbook.schemas import MONEY_SQL

# Text form of a timestamp in the feeds: date, space, time, and an optional
# fraction of one to six digits. Parsed with no time zone.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def parse(payload: Column) -> Column:
    """Payload text -> VARIANT, or NULL when the text is not valid JSON."""
    return F.try_parse_json(payload)


def with_parsed(df, payload_col: str, name: str = "_v"):
    """``df`` plus ``name``, the payload parsed once per row.

    The parse is produced by a one-row generator (``inline``) because
    Catalyst pushes a filter on a derived column below the projection that
    computes it, copying the expression into the filter: a filter on a
    field of the parsed payload would parse the text again for every
    reference. Filters are not pushed below a generator's output, so each
    row is parsed exactly once (a third of the time on real feeds)."""
    return df.select("*", F.inline(F.array(F.struct(parse(F.col(payload_col)).alias(name)))))


def select_fields(parsed: DataFrame, keep: list[str], fields: dict[str, Column]) -> DataFrame:
    """The columns ``keep`` and ``fields``, computed from the parsed payload.

    Spark guesses the size of a table from the width of its columns, and takes
    a VARIANT for a very wide one. A plain selection without it would make a
    large feed look small enough to be broadcast whole in a join. The output of
    a generator counts as large as its input, so the guess stays that of the feed."""
    return parsed.select(*keep, F.inline(F.array(F.struct(*[value.alias(name) for name, value in fields.items()]))))


def is_object(payload: Column, parsed: Column) -> Column:
    """True when the text parsed and is a JSON object (not an array or scalar)."""
    return parsed.isNotNull() & payload.rlike(r"^\s*\{")


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def field(parsed: Column, name: str) -> Column:
    """The raw VARIANT value of a top-level field (NULL if absent)."""
    return F.variant_get(parsed, _path(name), "variant")


def kind(parsed: Column, name: str) -> Column:
    """JSON type of a field: 'STRING', 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE',
    'BOOLEAN', 'VOID' (JSON null), 'OBJECT<..>', 'ARRAY<..>'; NULL if absent."""
    return F.schema_of_variant(field(parsed, name))


def is_string(parsed: Column, name: str) -> Column:
    return F.coalesce(kind(parsed, name) == "STRING", F.lit(False))


def text(parsed: Column, name: str) -> Column:
    """Field as exact text when it is a JSON string, else NULL."""
    return F.when(is_string(parsed, name), F.variant_get(parsed, _path(name), "string"))


def decimal(parsed: Column, name: str, sql_type: str = MONEY_SQL) -> Column:
    """A JSON number or numeric text as an exact decimal, rounded half away
    from zero to the type's scale; NULL if absent, null, or not numeric.

    Of the values that are neither, only a boolean would be taken for a number. One look
    at the kind tells it; each further one would read the field again in every row."""
    return F.when(kind(parsed, name) != "BOOLEAN", F.try_variant_get(parsed, _path(name), sql_type))


def whole_number(parsed: Column, name: str) -> Column:
    """A whole number given as a JSON number (5, 5.0) or numeric text ("5")
    as INT; NULL for fractions (4.7), text that is not a number, or overflow."""
    d = decimal(parsed, name, "decimal(38,28)")
    return F.when(d % 1 == 0, d.try_cast("int"))


def timestamp(parsed: Column, name: str) -> Column:
    """Text 'yyyy-MM-dd HH:mm:ss[.f{1,6}]' as TIMESTAMP_NTZ, else NULL.

    The session time zone plays no part: the value is read as wall time."""
    t = text(parsed, name)
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))


def canonical(payload: Column) -> Column:
    """One JSON text per distinct object: keys sorted, no spaces, escapes decoded,
    numbers of equal value written alike, nulls and unknown fields kept.

    Only a text with fractions, exponents or very long integers, whose digits a
    parsed VARIANT may lose, is rewritten outside the JVM."""
    unquoted = F.regexp_replace(payload, r'"(\\.|[^"\\])*+"', "")
    rewritten = _exact_json(F.when(unquoted.rlike(r"\d[.eE]|\d{19}|-0"), payload))
    return F.coalesce(rewritten, F.to_json(parse(payload)))


_ESCAPES = {i: f"\\u{i:04X}" for i in range(32)} | {ord(c): "\\" + e for c, e in zip('"\\\b\f\n\r\t', '"\\bfnrt')}


def exact_json(value) -> str:
    """JSON text of a parsed value whose numbers are decimals, in the form that Spark gives."""
    if isinstance(value, dict):
        keys = sorted(value, key=lambda k: k.encode("utf-16-be", "surrogatepass"))
        return "{" + ",".join(f"{exact_json(k)}:{exact_json(value[k])}" for k in keys) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(exact_json, value)) + "]"
    if isinstance(value, str):
        return '"' + value.translate(_ESCAPES) + '"'
    if isinstance(value, Decimal):
        sign, digits, power = value.as_tuple()
        text = "".join(map(str, digits)).lstrip("0")
        power += len(text) - len(text := text.rstrip("0"))
        # written out up to 40 digits, so that an exponent of a billion stays short
        plain = text + "0" * power if 0 <= power <= 40 else f"{text}E{power}"
        return ("-" if sign else "") + plain if text else "0"
    return json.dumps(value)


def _exact_or_none(text: str) -> str | None:
    try:
        return exact_json(json.loads(text, parse_float=Decimal, parse_int=Decimal))
    except (ValueError, ArithmeticError):  # no JSON, or an exponent beyond all decimals
        return None


@F.pandas_udf(StringType())
def _exact_json(payloads: pd.Series) -> pd.Series:
    return payloads.map(_exact_or_none, na_action="ignore")
