"""JSON helpers: strict validity, typed field extraction and encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
_END = "~end~"
_NUMBER_KINDS = r"^(BIGINT|DOUBLE|FLOAT|DECIMAL)"


def is_json_object(text: Column) -> Column:
    """True when ``text`` parses in full as one JSON object.

    The text is read as the first of two elements of an array whose last one is
    known, so anything after the object makes the array malformed, shorter or
    longer. ``NaN`` and ``Infinity`` count as numbers.
    """
    items = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')), "ARRAY<STRING>", _STRICT)
    # transform names the parsed value, so that the text is parsed once
    whole = F.transform(F.array(items), lambda i: (F.size(i) == 2) & (F.get(i, 1) == _END))
    return F.coalesce(text.rlike(r"^\s*\{") & F.get(whole, 0), F.lit(False))


def fields(text: Column, ddl: str, digits: tuple[str, ...] = ()) -> Column:
    """Parse ``text`` into a struct of the named fields, matched case-sensitively.

    ``ddl`` lists STRING and DOUBLE fields. A field that is missing or holds a
    value of another kind is null; the others keep their values. The text
    fields in ``digits`` also take numbers, as their digits. A field listed as
    both kinds gives its text as ``name`` and its number as ``name_number``.
    """
    names = [tuple(f.split()) for f in ddl.split(",")]
    both = {n for n, kind in names if kind == "STRING"} & {n for n, kind in names if kind == "DOUBLE"}
    parsed = F.from_json(text, ", ".join(f"`{n}` VARIANT" for n in dict(names)), _STRICT)

    def typed(value: Column) -> Column:
        out = []
        for name, kind in names:
            field = value[name]
            held = F.schema_of_variant(field)
            number = held.rlike(_NUMBER_KINDS)
            wanted = number if kind == "DOUBLE" else (held == "STRING") | number if name in digits else held == "STRING"
            out.append(F.when(wanted, F.try_variant_get(field, "$", kind.lower()))
                       .alias(f"{name}_number" if name in both and kind == "DOUBLE" else name))
        return F.struct(*out)

    # transform names the parsed value, so that the text is parsed once
    return F.get(F.transform(F.array(parsed), typed), 0)


def top_level(text: Column) -> Column:
    """Top-level members of a JSON object as a map of raw JSON text per key."""
    return F.from_json(text, "MAP<STRING, STRING>")


def encode(*cols: Column) -> Column:
    """Encode columns as one JSON object, keeping null fields as ``null``.

    Spark writes a number that is not finite as text; it becomes a bare number
    again. Quotes inside text are escaped, so only whole fields can match.
    """
    text = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return F.regexp_replace(text, r'"(open|high|low|close|current_price|threshold)":"(NaN|-?Infinity)"', r'"$1":$2')
