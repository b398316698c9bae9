"""Entity resolution for driver ids, so that standings can aggregate each person's full career.

Two conservative rules link ids. Fuzzy matching is deliberately avoided, because different people
often have ids that differ by one character.

``same_person``
    Driver records with the same full name, ignoring case and whitespace, and the same birth date.
    The id with the most facts becomes the canonical id.
``same_spelling``
    An id with no driver record that differs from other ids only in case or whitespace. It maps to
    the one known person with the same normalized id or, if there is none, to the most frequent
    variant. If several people match, it is left unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, struct, when

from gridlake.functions.text import normalize_for_matching
from gridlake.operators.dedupe import PartitionLayout, get_max_row_per_key
from gridlake.operators.joins import lookup
from gridlake.schema import FACT_KEY
from gridlake.scratch import materialize

OWN_ID = "own_id"
SAME_PERSON = "same_person"
SAME_SPELLING = "same_spelling"


def resolve_identities(facts: DataFrame, drivers: DataFrame) -> DataFrame:
    """Map every driver id in either table to its canonical ``person_id`` and ``matched_by`` rule.

    ``is_described`` flags ids present in ``drivers``; the ``facts`` column counts their fact rows.
    """
    has_full_name = col("driver_name").rlike(r"(?U)\S\s+\S")
    known_drivers = drivers.select(
        "driver_id",
        lit(True).alias("is_described"),
        when(
            has_full_name,
            concat("date_of_birth", normalize_for_matching(col("driver_name"))),
        ).alias("who"),
    )
    fact_counts = facts.groupBy("driver_id").agg(count("*").alias("facts"))
    ids_df = materialize(
        known_drivers.join(fact_counts, "driver_id", "full")
        .fillna({"is_described": False, "facts": 0})
        .withColumn("spelling", normalize_for_matching(col("driver_id")))
    )

    person_matches = _find_shared_values(
        ids_df, "who", _most_frequent_driver_id().alias("double_of")
    )
    resolved_df = lookup(ids_df, person_matches, ["who"]).withColumn(
        "person", when(col("is_described"), coalesce("double_of", "driver_id"))
    )
    canonical_id = when(count("person") == 0, _most_frequent_driver_id()).when(
        F.min("person") == F.max("person"), F.min("person")
    )
    spelling_matches = _find_shared_values(
        resolved_df, "spelling", canonical_id.alias("variant_of")
    )

    person_id = coalesce("person", "variant_of", "driver_id")
    match_rule = when(person_id == col("driver_id"), OWN_ID).when(
        col("is_described"), SAME_PERSON
    )
    return lookup(resolved_df, spelling_matches, ["spelling"]).select(
        "driver_id",
        person_id.alias("person_id"),
        match_rule.otherwise(SAME_SPELLING).alias("matched_by"),
        "is_described",
        "facts",
    )


def remap_to_person_ids(facts: DataFrame, identities: DataFrame) -> DataFrame:
    """Replace each fact's ``driver_id`` with its ``person_id`` and deduplicate the result.

    The same session entry may appear under several ids. The row with the canonical id is kept or,
    if there is none, the row with the greatest alias id. ``facts`` is scanned twice.
    """
    aliases = identities.filter("person_id != driver_id").select(
        "driver_id", "person_id"
    )
    value_columns = [name for name in facts.columns if name not in FACT_KEY]
    remapped_df = lookup(facts, materialize(aliases), ["driver_id"]).withColumns(
        {
            "is_own": col("person_id").isNull(),
            "delivered_as": col("driver_id"),
            "driver_id": coalesce("person_id", "driver_id"),
        }
    )
    order_columns = ["is_own", "delivered_as", *value_columns]
    deduplicated_df = get_max_row_per_key(
        remapped_df, FACT_KEY, order_columns, PartitionLayout(("driver_id",))
    )
    return deduplicated_df.select(*facts.columns)


def _find_shared_values(
    ids_df: DataFrame, match_column: str, agg_expr: Column
) -> DataFrame:
    """Return the non-null ``match_column`` values shared by several ids, each with ``agg_expr``."""
    grouped = ids_df.filter(col(match_column).isNotNull()).groupBy(match_column)
    return grouped.agg(count("*").alias("ids"), agg_expr).filter("ids > 1").drop("ids")


def _most_frequent_driver_id() -> Column:
    return F.min(struct(-col("facts"), "driver_id"))["driver_id"]
