"""Which fields JSON values hold, and with which types, at any depth."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropstat.config import shared_root

_KINDS = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def _typed(values: DataFrame) -> DataFrame:
    name = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    kind = reduce(lambda column, pair: column.when(name == pair[0], pair[1]), _KINDS.items(), F.when(F.col("value").isNull(), "null"))
    return values.withColumn("json_type", kind.otherwise("number"))


def field_inventory(records: DataFrame) -> DataFrame:
    """One row per ``path`` and ``json_type``: ``record_count`` records hold ``value_count`` such values.

    ``records`` has a unique ``record`` and its ``value``, a variant. Paths join field names by a dot, and
    ``[]`` stands for the elements of an array. Levels are taken apart one after the other, each in one
    job over the objects and arrays of the level above, so the work doesn't depend on a known schema.
    """
    shared_root(records.sparkSession)
    level, counts = _typed(records.select("record", F.lit("").alias("path"), "value")), []
    while True:
        dot = F.when(F.col("path") == "", "").otherwise(F.concat("path", F.lit(".")))
        fields = level.where("json_type = 'object'").select("record", dot.alias("path"), F.explode(F.expr("cast(value as map<string, variant>)")).alias("name", "value"))
        elements = level.where("json_type = 'array'").select("record", F.concat("path", F.lit("[]")).alias("path"), F.explode(F.expr("cast(value as array<variant>)")).alias("value"))
        level = _typed(fields.select("record", F.concat("path", "name").alias("path"), "value").union(elements)).checkpoint()
        # Outside arrays a record has a path once, so only values in arrays are counted record by record.
        several = F.col("path").contains("[]")
        per_record = level.groupBy("path", "json_type", F.when(several, F.col("record")).alias("record")).agg(F.count("*").alias("n"))
        counts.append(per_record.groupBy("path", "json_type").agg(
            F.sum(F.when(several, 1).otherwise(F.col("n"))).alias("record_count"), F.sum("n").alias("value_count")
        ))
        level = level.where("json_type in ('object', 'array')")
        if level.isEmpty():
            # a name may itself hold a dot or brackets, and so give a path of another level
            return reduce(DataFrame.union, counts).groupBy("path", "json_type").agg(
                F.sum("record_count").alias("record_count"), F.sum("value_count").alias("value_count")
            )
