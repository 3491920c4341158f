"""Document collections: read with a declared schema, append in one write.

The live store is a MongoDB collection reached through the public MongoDB
Spark connector (``format("mongodb")``). Offline, a collection is a folder of
JSON-lines files. Field names there may differ from the schema in case and
in word separators (``tagId``, ``TAG_ID`` and ``tag_id`` all name the
``tag_id`` column), and absent fields read as NULL, as in a document store.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONGODB = "mongodb"
JSON = "json"


def read_documents(
    spark: SparkSession,
    collection: str,
    schema: T.StructType,
    fmt: str = JSON,
    options: dict[str, str] | None = None,
    prefer_secondary: bool = False,
) -> DataFrame:
    """Load a collection under ``schema``; field names match without regard to case or underscores.

    With ``fmt="mongodb"``, ``collection`` is the collection name and
    ``options`` carries the connection settings; ``prefer_secondary`` reads
    from secondary copies when one is available. There the store itself brings
    the names into one form; of two spellings in a document the last counts. With ``fmt="json"``,
    ``collection`` is a folder of JSON-lines documents; equal values under two
    spellings of a field are one value. A document that is no JSON, a value that
    does not fit its type and differing values for one field raise an error:
    nothing is turned into NULL.
    """
    opts = dict(options or {})
    if fmt == MONGODB:
        stages = [*json.loads(opts.pop("aggregation.pipeline", "[]")), COMPARABLE_NAMES]
        reader = spark.read.format(MONGODB).schema(stored_schema(schema)).option("collection", collection)
        if prefer_secondary:
            reader = reader.option("readPreference.name", "secondaryPreferred")
        return under_schema(reader.options(**opts).option("aggregation.pipeline", json.dumps(stages)).load(), schema)
    if fmt != JSON:
        raise ValueError(f"unsupported document format {fmt!r}")
    # Parse each document into its fields, then pick the declared ones by their
    # normalized names and convert them; unknown fields are dropped.
    raw = spark.read.options(**opts).text(collection)
    fields = F.from_json("value", T.MapType(T.StringType(), T.StringType()), {"mode": "FAILFAST"})
    parsed = raw.select(_entries(fields).alias("doc"))
    return parsed.select(*[_field("doc", f).alias(f.name) for f in schema.fields])


def _entries(fields: Column) -> Column:
    """A document's fields with their names in the form that :func:`field_key` gives them."""
    return F.transform(
        F.map_entries(fields),
        lambda e: F.struct(F.replace(F.lower(e["key"]), F.lit("_"), F.lit("")).alias("key"), e["value"].alias("value")),
    )


# The expressions for a field are SQL text: built from columns, those of a wide schema take longer than the read.


def _values(entries: str, field: T.StructField) -> str:
    """The distinct values of a document, as text, under any spelling of a declared field."""
    own = f"filter({entries}, e -> e.key = '{field_key(field.name)}')"
    return f"array_distinct(filter(transform({own}, e -> e.value), v -> v is not null))"


def _read_value(values: str, field: T.StructField) -> tuple[str, str]:
    """A declared field's value, and whether it cannot be read: it does not fit the type, or there are several."""
    text = f"try_element_at({values}, 1)"
    value = f"try_cast({text} as {field.dataType.simpleString()})"
    return value, f"(size({values}) > 1 or ({text} is not null and {value} is null))"


def _field(entries: str, field: T.StructField) -> Column:
    """A declared field's value. One that cannot be converted, or two that differ, stop the read."""
    values = _values(entries, field)
    value, wrong = _read_value(values, field)
    message = f"concat('field {field.name} cannot be read from ', to_json({values}))"
    return F.expr(f"if({wrong}, cast(raise_error({message}) as {field.dataType.simpleString()}), {value})")


def checked_documents(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Each JSON document of column ``value`` under ``schema``, with the ``reasons`` why it cannot be read.

    Fields are matched as in :func:`read_documents`. ``reasons`` is empty for a
    readable document; otherwise it names the broken text (``document``) or
    the fields whose value does not fit or has two differing spellings.
    """
    fields = F.when(F.try_parse_json("value").isNotNull(), F.from_json("value", T.MapType(T.StringType(), T.StringType())))
    doc = raw.select("value", _entries(fields).alias("doc"))
    found = doc.select("value", "doc", *(F.expr(_values("doc", f)).alias(f.name) for f in schema.fields))
    read = {f.name: _read_value(f"`{f.name}`", f) for f in schema.fields}
    reasons = F.when(F.col("doc").isNull(), F.array(F.lit("document"))).otherwise(
        F.array_compact(F.array(*(F.when(F.expr(wrong), F.lit(name)) for name, (_, wrong) in read.items())))
    )
    return found.select("value", *(F.expr(value).alias(name) for name, (value, _) in read.items()), reasons.alias("reasons"))


def field_key(name: str) -> str:
    """The form in which field names are compared: lower case, without underscores."""
    return name.replace("_", "").lower()


#: The aggregation stage that gives every top-level field of a stored document the name :func:`field_key` gives it.
COMPARABLE_NAMES = {
    "$replaceWith": {
        "$arrayToObject": {
            "$map": {
                "input": {"$objectToArray": "$$ROOT"},
                "in": {
                    "k": {"$toLower": {"$replaceAll": {"input": "$$this.k", "find": "_", "replacement": ""}}},
                    "v": "$$this.v",
                },
            }
        }
    }
}


def stored_schema(schema: T.StructType) -> T.StructType:
    """``schema`` with the names that its fields have after :data:`COMPARABLE_NAMES`."""
    return T.StructType([T.StructField(field_key(f.name), f.dataType, True) for f in schema.fields])


def under_schema(stored: DataFrame, schema: T.StructType) -> DataFrame:
    """Documents read under :func:`stored_schema`, with the declared names."""
    return stored.select(*(F.col(field_key(name)).alias(name) for name in schema.fieldNames()))


def write_documents(
    df: DataFrame,
    collection: str,
    fmt: str = JSON,
    options: dict[str, str] | None = None,
    write_concern: str = "majority",
) -> None:
    """Append ``df`` to a collection in one distributed write.

    With ``fmt="mongodb"`` the write asks for acknowledgement by
    ``write_concern`` (a majority of copies by default). Offline, the JSON
    files of the write become visible together when the job commits, so a
    failed write leaves no partial copy for a later reader. NULL values are
    written as explicit NULLs.
    """
    opts = dict(options or {})
    if fmt == MONGODB:
        (
            df.write.format(MONGODB)
            .mode("append")
            .option("collection", collection)
            .option("writeConcern.w", write_concern)
            .options(**opts)
            .save()
        )
        return
    if fmt != JSON:
        raise ValueError(f"unsupported document format {fmt!r}")
    (
        df.write.mode("append")
        .option("ignoreNullFields", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        # Commit algorithm 1 publishes all files at job commit, never task by task.
        .option("mapreduce.fileoutputcommitter.algorithm.version", "1")
        .options(**opts)
        .json(collection)
    )
