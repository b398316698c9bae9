"""Pre-ingestion checks that validate source records without loading them.

The reports take landing records: ``record_no``, ``batch_id``, ``file_name`` and ``body``.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_keys,
    when,
    zeroifnull,
)

from gridlake.concurrency import map_concurrently
from gridlake.functions.text import is_blank
from gridlake.operators.joins import lookup
from gridlake.plans.bronze import ACCEPTED, REFUSED_MALFORMED, REFUSED_MISSING, Load
from gridlake.schema import ENTITIES, Entity, FileFormat
from gridlake.scratch import materialize
from gridlake.sources import formats
from gridlake.sources.landing import LandingZone

_JSON_ENTITIES = [entity for entity in ENTITIES if entity.format is not FileFormat.CSV]


def dry_run(
    landing: LandingZone, batch_id: str, entities: Iterable[Entity] = ENTITIES
) -> list[Load]:
    """Return each entity's expected load result for a batch, without writing anything."""

    def validate_entity(entity: Entity) -> Load:
        if not landing.has_files(entity, batch_id):
            return Load(entity.name, batch_id, REFUSED_MISSING)
        first_bad_file = F.min(when(col(formats.MALFORMED_COLUMN), col("source_file")))
        # Reference every column, because Spark does not parse or validate pruned columns.
        all_columns_hash = F.max(F.hash(*entity.source_columns))
        records = landing.read(entity, batch_id)
        try:
            row_count, bad_file, _ = records.agg(
                count("*"), first_bad_file, all_columns_hash
            ).first()
        except formats.READ_ERRORS as error:
            if not (bad_file := landing.malformed_file(error)):
                raise
            return Load(entity.name, batch_id, REFUSED_MALFORMED, bad_file=bad_file)
        if bad_file and entity.strict:
            return Load(entity.name, batch_id, REFUSED_MALFORMED, bad_file=bad_file)
        return Load(entity.name, batch_id, ACCEPTED, row_count)

    return map_concurrently(landing.spark, entities, validate_entity)


def build_validation_report(records: DataFrame) -> DataFrame:
    """Report file, record and malformed counts and the load ``verdict`` per batch and entity."""
    body, file_entity = col("body"), col("owner")
    is_record = ~is_blank(body)
    malformed_checks = (
        when(file_entity == e.name, formats.is_malformed(body, e)) for e in ENTITIES
    )
    file_stats = (
        records.withColumn("owner", formats.get_entity_name(col("file_name")))
        .withColumn(
            "bad_record",
            when(is_record & coalesce(*malformed_checks), col("record_no")),
        )
        .groupBy("batch_id", "owner", "file_name")
        .agg(
            count_if(is_record).alias("records"),
            count("bad_record").alias("malformed"),
            F.min("bad_record").alias("first_bad_record"),
        )
    )

    # Pair every file with every entity so that entities without files still appear in the report.
    exploded_df = file_stats.withColumn(
        "entity", explode(lit([entity.name for entity in ENTITIES]))
    )

    def when_entity_matches(column: str) -> Column:
        return when(file_entity == col("entity"), col(column))

    load_stats = exploded_df.groupBy("batch_id", "entity").agg(
        count(when_entity_matches("file_name")).alias("files"),
        zeroifnull(F.sum(when_entity_matches("records"))).alias("records"),
        zeroifnull(F.sum(when_entity_matches("malformed"))).alias("malformed"),
        F.min(when_entity_matches("first_bad_record")).alias("first_bad_record"),
    )
    is_strict = col("entity").isin(
        [entity.name for entity in ENTITIES if entity.strict]
    )
    load_status = (
        when(col("files") == 0, REFUSED_MISSING)
        .when(is_strict & (col("malformed") > 0), REFUSED_MALFORMED)
        .otherwise(ACCEPTED)
    )
    return load_stats.withColumn("verdict", load_status)


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Count populated, null and missing values per batch, JSON entity and top-level field.

    Fields not declared in the schema are silently dropped during ingestion.
    """
    fields = col("fields")
    field_name = col("field_name")
    # Append a null field name so that each object yields one extra row, used to count the objects.
    field_names = array_append(
        array_distinct(map_keys(fields)), lit(None).cast("string")
    )
    field_counts = materialize(
        records.withColumn("entity", formats.get_entity_name(col("file_name")))
        .filter(col("entity").isin([entity.name for entity in _JSON_ENTITIES]))
        .select(
            "batch_id", "entity", formats.parse_json_fields(col("body")).alias("fields")
        )
        .withColumn("field_name", explode(field_names))
        .groupBy("batch_id", "entity", "field_name")
        .agg(count("*").alias("present"), count(fields[field_name]).alias("with_value"))
    )
    object_counts = field_counts.filter(field_name.isNull()).selectExpr(
        "batch_id", "entity", "present objects"
    )
    is_declared_exprs = (
        when(col("entity") == entity.name, field_name.isin(*entity.source_columns))
        for entity in _JSON_ENTITIES
    )
    return lookup(
        field_counts.filter(field_name.isNotNull()),
        object_counts,
        ["batch_id", "entity"],
    ).select(
        "batch_id",
        "entity",
        "field_name",
        coalesce(*is_declared_exprs).alias("is_declared"),
        "with_value",
        (col("present") - col("with_value")).alias("with_null"),
        (col("objects") - col("present")).alias("absent"),
    )
