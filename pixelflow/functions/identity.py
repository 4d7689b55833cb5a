"""Who an event belongs to.

The request's ``user_id`` wins unless it is NULL or ''.  Otherwise the
payload's ``user.id`` is used when it is a non-empty string or a number other
than 0 (read as its text); false, 0, '' and null count as missing.  The literal
'undefined' is an ordinary user key here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelflow.functions import payload as P


def blank_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def payload_user_id(v: Column) -> Column:
    """user.id of an object payload when it identifies someone, else NULL."""
    x = P.field(v, "$.user.id")
    as_text = F.try_variant_get(x, "$", "string")
    from_string = F.when(P.is_string(x), blank_to_null(as_text))
    nonzero = F.try_variant_get(x, "$", P.MONEY) != F.lit(0)
    from_number = F.when(P.is_number(x) & F.coalesce(nonzero, F.lit(True)), as_text)
    return F.coalesce(from_string, from_number)


def payload_user_email(v: Column) -> Column:
    """user.email when it is a non-empty string, else NULL."""
    return blank_to_null(P.string_field(v, "$.user.email"))


def resolved_user_id(user_id: Column, v: Column) -> Column:
    return F.coalesce(blank_to_null(user_id), payload_user_id(v))


def identity_source(user_id: Column, v: Column) -> Column:
    """'column', 'payload' or 'anonymous': where the resolved user comes from."""
    return (
        F.when(blank_to_null(user_id).isNotNull(), F.lit("column"))
        .when(payload_user_id(v).isNotNull(), F.lit("payload"))
        .otherwise(F.lit("anonymous"))
    )


def sanitize_id(c: Column) -> Column:
    """The literal text 'undefined' becomes NULL; everything else stays."""
    return F.nullif(c, F.lit("undefined"))
