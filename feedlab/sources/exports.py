"""Stores of daily exports whose file format and columns changed over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: File endings, and the options under which each format gives back what was written.
FORMATS = {"json": {"mode": "FAILFAST", "allowNonNumericNumbers": "true"}, "orc": {}, "parquet": {}}


def read_exports(spark: SparkSession, root: str, schema: T.StructType, partition: str = "day") -> DataFrame:
    """One table over all folders ``<root>/<partition>=<value>``, whatever the format of their files.

    ``schema`` names the columns and types of the table. A column that a file lacks is
    null there, columns that are not named are not read, and a filter on the partition
    column leaves out whole folders. The folder's name stays text.
    """
    declared = T.StructType([*schema.fields, T.StructField(partition, T.StringType())])
    tables = [spark.read.format(kind).schema(declared).options(**options, pathGlobFilter=f"*.{kind}").load(root) for kind, options in FORMATS.items()]
    return reduce(DataFrame.unionByName, tables).select(partition, *schema.names)
