"""Reading fields out of JSON event payloads.

Payloads are stored as JSON text.  They are parsed once into a VARIANT column
and every field is read from it with ``try_variant_get``, so a malformed or
oddly typed value yields NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# schema_of_variant names for JSON numbers.
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"

MONEY = "decimal(38,6)"


def parse(text: Column) -> Column:
    """JSON text to VARIANT; NULL when the text is not JSON."""
    return F.try_parse_json(text)


def field(v: Column, path: str) -> Column:
    """The VARIANT at ``path`` ('$.a.b'); NULL when absent or the parent has another shape."""
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column) -> Column:
    """Type name of a VARIANT value, e.g. OBJECT<...>, ARRAY<...>, STRING, BIGINT, VOID."""
    return F.schema_of_variant(v)


def is_number(v: Column) -> Column:
    return json_type(v).rlike(_NUMBER_TYPES)


def is_string(v: Column) -> Column:
    return json_type(v) == F.lit("STRING")


def text(v: Column, path: str) -> Column:
    """A field as text: strings as they are, numbers and booleans as their JSON text.

    Objects, arrays and JSON null give NULL.
    """
    x = field(v, path)
    t = json_type(x)
    return F.when(
        ~(t.startswith("OBJECT") | t.startswith("ARRAY") | (t == "VOID")),
        F.try_variant_get(x, "$", "string"),
    )


def string_field(v: Column, path: str) -> Column:
    """A field only when it is a JSON string."""
    x = field(v, path)
    return F.when(is_string(x), F.try_variant_get(x, "$", "string"))


def amount(v: Column, path: str) -> Column:
    """A money field as decimal(38,6) when it is a JSON number or numeric text, else NULL."""
    x = field(v, path)
    return F.when(is_number(x) | is_string(x), F.try_variant_get(x, "$", MONEY))


def integral(v: Column, path: str) -> Column:
    """An int field when the JSON value is an integral number, else NULL."""
    x = field(v, path)
    as_dec = F.try_variant_get(x, "$", MONEY)
    return F.when(is_number(x) & (as_dec == F.floor(as_dec)), F.try_variant_get(x, "$", "int"))


def array_elements(v: Column, path: str) -> Column:
    """array<variant> when the value at ``path`` is a JSON array, else NULL."""
    return F.try_variant_get(v, path, "array<variant>")


def revenue(v: Column) -> Column:
    """Stated order revenue: ecommerce.revenue when a number or numeric text."""
    return amount(v, "$.ecommerce.revenue")


def transaction_id(v: Column) -> Column:
    """ecommerce.transaction_id as text; NULL when absent."""
    return text(v, "$.ecommerce.transaction_id")


def order_id(v: Column) -> Column:
    """A transaction id usable as an order key: non-empty text, else NULL."""
    return F.nullif(transaction_id(v), F.lit(""))


def items(v: Column) -> Column:
    """ecommerce.items as array<variant> when it is an array, else NULL."""
    return array_elements(v, "$.ecommerce.items")


def strict_json_parts(text_col: Column) -> dict[str, Column]:
    """The two halves of strict parsing, to be evaluated once each (see ``strict_json_text``)."""
    digest = F.md5(text_col)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text_col, F.lit(',"'), digest, F.lit('"]')))
    return {
        "_strict_ok": F.coalesce(F.try_variant_get(wrapped, "$[1]", "string") == digest, F.lit(False)),
        "_strict_full": F.to_json(wrapped),
    }


def strict_json_from_parts(ok: Column, full: Column) -> Column:
    # full = '[' + canonical + ',"' + digest + '"]' and an md5 digest has 32 characters.
    return F.when(ok, F.substr(full, F.lit(2), F.length(full) - F.lit(37)))


def strict_json_text(text_col: Column) -> Column:
    """Canonical JSON text of ``text_col`` when it is strict JSON, else NULL.

    Strict means what a browser's JSON.parse accepts: double quotes only, no
    trailing text, repeated keys allowed (the last wins).  ``try_parse_json``
    ignores text after the first value, so the text is parsed inside
    ``[<text>,"<digest of text>"]``: it is valid only when element 1 reads back
    as that digest, which trailing text, a second value or a stray bracket all
    break.  The canonical text is then cut out of the wrapper's serialisation,
    so the value is never copied out of the wrapper.
    """
    parts = strict_json_parts(text_col)
    return strict_json_from_parts(parts["_strict_ok"], parts["_strict_full"])


def is_container_json(json_text: Column) -> Column:
    """True when canonical JSON text is an object or an array."""
    return F.substr(json_text, F.lit(1), F.lit(1)).isin("{", "[")
