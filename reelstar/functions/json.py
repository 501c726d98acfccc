"""Reading a field out of JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Where the name service puts its label.
LABEL_PATH = "$.data.FGNL.gender"


def json_string_at(body: Column, path: str = LABEL_PATH) -> Column:
    """The JSON string at ``path``, or null.

    The whole body must be valid JSON (cut-off text, text after the object, HTML and
    empty bodies give null) and the value must be a JSON string: a JSON null, a number or an
    object gives null. Parsing stays in the JVM.
    """
    # The parser stops after one value. As the only item of a list, nothing may follow it.
    parsed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    # A body that closes the list itself, such as '{} ] [ {}', passes that. It can't close an object as well.
    alone = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}"))).isNotNull()
    path = "$[0]" + path.removeprefix("$")
    node = F.when(alone & F.try_variant_get(parsed, "$[1]", "variant").isNull() & body.rlike(r"\}\s*$"),
                  F.try_variant_get(parsed, path, "variant"))
    return F.when(F.schema_of_variant(node) == F.lit("STRING"),
                  F.try_variant_get(parsed, path, "string"))
