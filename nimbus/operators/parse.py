"""Parsing landed responses against the declared schemas, and routing them.

Each body is parsed once, in the JVM. It is placed between two marks that hold
its own SHA-256, so that trailing text, a second document or a missing end
moves or loses a mark. A truncated or repeated document, a non-object, or a
present field whose value does not fit its declared type marks the row as
malformed instead of failing the job or silently nulling the field.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbus.schemas import CURRENT_BODY, FORECAST_BODY, MARK_FIELD

#: Fields that only JSON text fits. Other fields declared as text hold whatever the body has there.
TEXT_FIELDS = ("name", "base", "country", "main", "description", "icon", "dt_txt", "pod")

_MISFIT = "_misfit"
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _MISFIT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _with_kinds(kind: T.DataType, name: str = "") -> T.DataType:
    """The schema with text fields as variants, which keep the kind of JSON value they hold."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _with_kinds(f.dataType, f.name)) for f in kind])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_with_kinds(kind.elementType))
    return T.VariantType() if isinstance(kind, T.StringType) and name in TEXT_FIELDS else kind


def _not_text(value: Column, kind: T.DataType) -> Column:
    """Whether any text field within ``value`` holds something else."""
    if isinstance(kind, T.StructType):
        return functools.reduce(operator.or_, [_not_text(value[f.name], f.dataType) for f in kind], F.lit(False))
    if isinstance(kind, T.ArrayType):
        return F.coalesce(F.exists(value, lambda x: _not_text(x, kind.elementType)), F.lit(False))
    if isinstance(kind, T.VariantType):
        return ~F.coalesce(F.schema_of_variant(value).isin("STRING", "VOID"), F.lit(True))
    return F.lit(False)


def with_doc(responses: DataFrame, schema=CURRENT_BODY) -> DataFrame:
    """Add ``doc`` (the parsed body) and ``well_formed`` (one complete, well-typed JSON object)."""
    kinds = _with_kinds(schema)
    digest = F.sha2("body", 256)
    mark = F.concat(F.lit(f'{{"{MARK_FIELD}":"'), digest, F.lit('"}'))
    enclosed = F.concat(F.lit('{"parts":['), mark, F.lit(","), F.col("body"), F.lit(","), mark, F.lit("]}"))
    read = T.StructType([T.StructField("parts", T.ArrayType(kinds)), T.StructField(_MISFIT, T.StringType())])
    before, body, after = (F.get("_read.parts", F.lit(i)) for i in range(3))
    whole = (F.size("_read.parts") == 3) & (before[MARK_FIELD] == digest) & (after[MARK_FIELD] == digest)
    fits = F.col(f"_read.{_MISFIT}").isNull() & body.isNotNull() & ~_not_text(body, kinds)
    return (
        responses.withColumn("_read", F.from_json(enclosed, read, _JSON_OPTIONS))
        .withColumns({"doc": body.try_cast(schema), "well_formed": F.coalesce(whole & fits, F.lit(False))})
        .drop("_read")
    )


def reason(status: Column, well_formed: Column) -> Column:
    """Why a response is rejected, or null when it is accepted."""
    return (
        F.when(status.isNull(), F.lit("no_response"))
        .when(status != 200, F.concat(F.lit("http_"), status.cast("string")))
        .when(~well_formed, F.lit("malformed"))
    )


def with_route(responses: DataFrame, schema=CURRENT_BODY) -> DataFrame:
    """Parse and add ``outcome`` ('accepted' or 'rejected') and ``reason``."""
    parsed = with_doc(responses, schema)
    why = reason(F.col("status"), F.col("well_formed"))
    return parsed.withColumn("reason", why).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    )


def accepted(responses: DataFrame, schema=CURRENT_BODY) -> DataFrame:
    """Accepted responses with their parsed ``doc``.

    The accepted document leaves through a one-element ``explode_outer`` and
    the filter tests that generated column. A plain filter on the parse result
    would be pushed below the parsing projection and parse every body again.
    """
    parsed = with_doc(responses, schema)
    ok = (F.col("status") == 200) & F.col("well_formed")
    return (
        parsed.select(*responses.columns, F.explode_outer(F.when(ok, F.array(F.col("doc")))).alias("doc"))
        .where(F.col("doc").isNotNull())
    )


def rejected(responses: DataFrame, schema=CURRENT_BODY) -> DataFrame:
    """Rejected responses with their reason and original body (the quarantine)."""
    return with_route(responses, schema).where(F.col("outcome") == "rejected").drop("doc", "well_formed")


def accepted_forecasts(responses: DataFrame) -> DataFrame:
    return accepted(responses, FORECAST_BODY)


def rejected_forecasts(responses: DataFrame) -> DataFrame:
    return rejected(responses, FORECAST_BODY)


def route_responses(responses: DataFrame) -> DataFrame:
    """One row per landed response: outcome and reason, keeping repeats."""
    return with_route(responses).select(
        "response_id", "location_id", "status", "fetched_at", "outcome", "reason"
    )
