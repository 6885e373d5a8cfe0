"""Field paths and JSON kinds present in a document.

Used to profile landed bodies and to spot fields that appear or vanish at the
provider. The walk runs per row on executors inside an Arrow-batched UDF; the
aggregation over documents is done by Spark.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

PATH_KINDS_TYPE = T.ArrayType(
    T.StructType([T.StructField("path", T.StringType()), T.StructField("kinds", T.IntegerType())])
)

# JSON kinds in sorted order; bit i of a kinds mask stands for KINDS[i].
KINDS = ["array", "boolean", "integer", "null", "number", "object", "string"]
_BIT = {k: 1 << i for i, k in enumerate(KINDS)}


def _kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def _walk(value, prefix, out):
    pending = [(value, prefix)]
    while pending:
        value, prefix = pending.pop()
        if isinstance(value, dict):
            children = [(f"{prefix}.{key}" if prefix else key, child) for key, child in value.items()]
        elif isinstance(value, list):
            children = [(f"{prefix}[]", child) for child in value]
        else:
            continue
        out.update((path, _kind(child)) for path, child in children)
        pending += [(child, path) for path, child in children]


def _reject(text):
    raise ValueError(f"{text} is not JSON")


def _number_kind(text):
    # json keeps "1.0" and "1e3" as floats, so they profile as 'number'.
    return float(text)


def paths_of(text):
    """Distinct paths of a JSON object text with a mask of the kinds seen there; None if not one object or nested too deep to parse."""
    if text is None:
        return None
    try:
        doc = json.loads(text, parse_float=_number_kind, parse_constant=_reject)
    except (ValueError, RecursionError):
        return None
    if not isinstance(doc, dict):
        return None
    out = set()
    _walk(doc, "", out)
    masks = {}
    for path, kind in out:
        masks[path] = masks.get(path, 0) | _BIT[kind]
    return [{"path": p, "kinds": m} for p, m in sorted(masks.items())]


@F.pandas_udf(PATH_KINDS_TYPE)
def json_paths(bodies: pd.Series) -> pd.Series:
    """Per body: its distinct field paths with a kinds mask, or null when not one JSON object."""
    return bodies.map(paths_of)


def kinds_of(mask):
    """Sorted kind names of a kinds mask column."""
    return F.array_compact(F.array(*[F.when(mask.bitwiseAND(1 << i) != 0, F.lit(k)) for i, k in enumerate(KINDS)]))
