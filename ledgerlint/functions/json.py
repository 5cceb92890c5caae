"""Column expressions for JSON texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"maxNestingDepth": str(2**31 - 1), "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def whole_json(text: str) -> Column:
    """Column ``text`` as VARIANT if it is exactly one valid JSON value, else NULL.

    Spark's parser stops after the first value. So the text is read as the
    first element of a list whose second is the text's own digest: whatever
    follows the value breaks the list or comes before the digest.
    """
    end = F.md5(text)
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]')), "variant", STRICT)
    return F.when(F.try_variant_get(pair, "$[1]", "string") == end, F.try_variant_get(pair, "$[0]", "variant"))


def json_string(value: Column, path: str) -> Column:
    """The string at ``path`` of a VARIANT; NULL if there is nothing or another type."""
    found = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(value, path, "string"))
