"""DataFrame helpers shared by the operators."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, make_valid_utf8

from gridlake.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def valid_utf8_text() -> Column:
    """Replace invalid UTF-8 bytes in ``text`` with U+FFFD. Spark tolerates them; Python does not."""
    return make_valid_utf8(col("text").cast("string"))


def with_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing any with the same names.

    Passing the struct through a generator prevents the optimizer from inlining its expression
    into every projection and filter that references a field.
    """
    temp_col = f"fields_{uuid4().hex}"
    struct_df = rows.withColumn(temp_col, explode(array(fields)))
    new_columns = {
        field: col(temp_col)[field]
        for field in struct_df.schema[temp_col].dataType.names
    }
    return struct_df.withColumns(new_columns).drop(temp_col)


def store(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Call ``materialize`` and let executors delete the write's shuffle files once it finishes.

    Otherwise Spark keeps them until its next garbage collection, and they add up on a large corpus.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, compression=compression)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
