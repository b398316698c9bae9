"""An exact self-join on the Jaccard similarity of word shingles (Xiao, Wang, Lin and Yu, 2008).

Two similar sets must share one of their rarest shingles, so only those prefixes are joined. Length,
position and suffix filters prune most candidates within that join. Each remaining pair is then
verified once against the full sets.
"""

from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gridlake.llm.batches import lengths_to_offsets, slice_by_size
from gridlake.llm.frames import store
from gridlake.llm.shingles import mix64, build_ordered_sets
from gridlake.operators.graph import component_labels, relabel
from gridlake.operators.joins import lookup
from gridlake.scratch import write_and_clean_up

# To limit skew, sets sharing a prefix shingle are salted into tiles of roughly this many entries.
ENTRIES_PER_TILE = 256
_TOKENS_PER_SLICE = 1_000_000

# Each suffix is summarized as a bitmap holding the parity of its shingle count in 256 hash buckets.
_PARITY_COLUMNS = [f"parity_{word}" for word in range(4)]
_PREFIX_ENTRY_COLUMNS = ["set_id", "size", "position", "previous", *_PARITY_COLUMNS]


def find_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` from a ``JaccardJoin``.

    ``component_id`` is the smallest id in the connected component, and is null only if none of the
    component's rows has an id.
    """
    members = write_and_clean_up(JaccardJoin(docs, words, percent).members, store)
    return lookup(members, _select_representatives(members, "group"), ["group"]).select(
        "doc_id", "n_shingles", col("leader.doc_id").alias("component_id")
    )


def deduplicate(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep the full row with the smallest id in each component (see ``find_components``)."""

    def build_row_key(text_hash: Column) -> Column:
        return concat_ws(":", col("doc_id").cast("long"), text_hash).alias("identity")

    def get_representative_keys() -> DataFrame:
        members = JaccardJoin(docs, words, percent).members()
        return (
            _select_representatives(members, "group")
            .select("leader.*")
            .select(build_row_key(col("text_hash")))
        )

    keyed_rows = docs.select(build_row_key(xxhash64("text")), struct("*").alias("row"))
    representative_keys = write_and_clean_up(get_representative_keys, store)
    return (
        keyed_rows.dropDuplicates(["identity"])
        .join(representative_keys, "identity", "semi")
        .select("row.*")
    )


class JaccardJoin:
    """Links rows of ``docs`` whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, and A-Z are lowercased. A document's set contains its
    distinct shingles of ``words`` words; a shorter document forms a single shingle. Null or blank
    text gives an empty set, which matches nothing. Every row counts as a document, including
    duplicates and rows with a null ``doc_id``. Only ``doc_id`` and ``text`` are used.

    Identical sets are deduplicated before the join, however many documents share them.
    """

    def __init__(self, docs: DataFrame, words: int = 5, percent: int = 80):
        if words < 1 or not 0 < percent <= 100:
            raise ValueError("words must be positive, and percent from 1 to 100")
        self._docs = docs
        self._words = words
        self._percent = percent

    def members(self) -> DataFrame:
        """Return the documents with a ``group`` column identifying their connected component.

        Hub links are verified first: they scale linearly with the number of sets and already
        connect most of each near-duplicate cluster. The full join then skips pairs that are already
        connected, which does not change the components.
        """
        hub_pairs = self._entries.select("set_id", explode("hubs").alias("hub"))
        checked_pairs = store(self._verify(_distinct_pairs(hub_pairs, "set_id", "hub")))
        hub_labels = component_labels(checked_pairs.filter("is_link").select("a", "b"))

        entries = relabel(
            self._entries.withColumn("group", col("set_id")), "group", hub_labels
        )
        links = self._verify(
            self._candidates(entries).join(checked_pairs, ["a", "b"], "anti")
        )
        component_edges = relabel(
            relabel(links.filter("is_link").select("a", "b"), "a", hub_labels),
            "b",
            hub_labels,
        )
        merged_labels = component_labels(component_edges)

        sets = self._sets.select("set_key", col("set_id").alias("group"))
        groups = relabel(relabel(sets, "group", hub_labels), "group", merged_labels)
        return lookup(self._documents.drop("tokens"), groups, ["set_key"]).withColumn(
            "group", coalesce(col("group").cast("string"), _set_group_key())
        )

    def copies(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``representative``, the smallest id with the same set."""
        members = self._documents.withColumn("group", _set_group_key())
        return lookup(
            members, _select_representatives(members, "group"), ["group"]
        ).select("doc_id", col("leader.doc_id").alias("representative"))

    def pairs(self) -> DataFrame:
        """Return each linked pair of representatives once, with its ``similarity``.

        Pairs are ordered so that ``doc_a`` < ``doc_b``. A near-duplicate cluster has quadratically
        many links; ``find_components`` avoids enumerating them.
        """
        links = self._links
        representatives = self._sets.join(
            _select_representatives(self._documents, "set_key"), "set_key"
        )
        for side in "ab":
            side_ids = representatives.select(
                col("set_id").alias(side), col("leader").alias(f"leader_{side}")
            )
            links = lookup(links, side_ids, [side], "inner")
        return links.select(
            least("leader_a", "leader_b")["doc_id"].alias("doc_a"),
            greatest("leader_a", "leader_b")["doc_id"].alias("doc_b"),
            "similarity",
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows linked to it.

        Rows with identical sets are counted without being paired, so this costs no more than
        ``pairs``.
        """
        documents = self._documents.select("doc_id", "set_key", "n_shingles")
        doc_counts = store(
            documents.filter("n_shingles > 0").groupBy("set_key").count()
        )
        sets = self._sets.select("set_id", "set_key").join(doc_counts, "set_key")
        directed_edges = self._links.selectExpr("stack(2, a, b, b, a) AS (own, set_id)")
        neighbor_counts = (
            lookup(directed_edges, sets, ["set_id"], "inner")
            .groupBy(col("own").alias("set_id"))
            .agg(F.sum("count").alias("count"))
        )
        neighbor_counts_by_key = neighbor_counts.join(self._sets, "set_id").select(
            "set_key", "count"
        )
        n_links = (F.sum("count") - 1).alias("n_links")
        totals = (
            doc_counts.unionByName(neighbor_counts_by_key)
            .groupBy("set_key")
            .agg(n_links)
        )
        return lookup(documents, totals, ["set_key"]).select(
            "doc_id", zeroifnull("n_links").alias("n_links")
        )

    @cached_property
    def _links(self) -> DataFrame:
        """All linked pairs of sets ``a`` and ``b``, with their ``similarity``."""
        entries = self._entries.withColumn("group", col("set_id"))
        return store(
            self._verify(self._candidates(entries)).filter("is_link").drop("is_link")
        )

    @cached_property
    def _documents(self) -> DataFrame:
        return store(build_ordered_sets(self._docs, self._words, self._percent))

    @cached_property
    def _sets(self) -> DataFrame:
        """The distinct sets with enough shared shingles to potentially match another set."""
        return store(
            self._documents.filter(F.size("tokens") > 0)
            .select("set_key", col("n_shingles").alias("size"), "tokens")
            .dropDuplicates(["set_key"])
            .withColumn("set_id", monotonically_increasing_id())
        )

    @cached_property
    def _entries(self) -> DataFrame:
        """The prefix entries that can produce a link, each with candidate ``hubs`` to verify first.

        Two hubs are selected from the sets sharing a shingle: the set with the fewest rarer
        shingles, which in a near-duplicate cluster is closest to the original, and one chosen
        pseudorandomly by hash.
        """
        schema = ", ".join(f"{name} long" for name in ["token", *_PREFIX_ENTRY_COLUMNS])
        entries = self._sets.mapInArrow(
            partial(_prefix_entries, percent=self._percent), schema
        )
        entry = struct(*_PREFIX_ENTRY_COLUMNS)
        id_hash = xxhash64("set_id")
        hubs = array(min_by(entry, struct("position", id_hash)), min_by(entry, id_hash))
        shared_tokens = (
            entries.groupBy("token")
            .agg(
                count("*").alias("sets"),
                F.min("size").alias("least_size"),
                hubs.alias("hubs"),
            )
            .filter("sets > 1")
        )
        size = col("size")
        candidate_hubs = F.filter("hubs", lambda hub: self._may_link(entry, hub))
        return store(
            lookup(entries, shared_tokens, ["token"], "inner")
            .filter(self._suffices(size - col("position"), size, col("least_size")))
            .select(
                "token", *_PREFIX_ENTRY_COLUMNS, candidate_hubs["set_id"].alias("hubs")
            )
        )

    def _candidates(self, entries: DataFrame) -> DataFrame:
        """Return the pairs of sets ``a`` and ``b`` from different groups that pass all filters.

        For each shingle, only sets outside the largest group are on the probe side of the join.
        """
        multi_group_tokens = (
            entries.groupBy("token", "group")
            .count()
            .groupBy("token")
            .agg(
                count("*").alias("groups"),
                F.max(struct("count", "group"))["group"].alias("largest"),
                ceil(F.sum("count") / ENTRIES_PER_TILE).alias("tiles"),
            )
            .filter("groups > 1")
        )
        entry = struct(
            *_PREFIX_ENTRY_COLUMNS,
            "group",
            (col("group") != col("largest")).alias("looks"),
        )
        entries = lookup(entries, multi_group_tokens, ["token"], "inner")
        postings = store(entries.select("token", "tiles", entry.alias("x")))
        all_tiles = explode(sequence(lit(0), col("tiles") - 1))
        assigned_tile = pmod(xxhash64("x.set_id"), "tiles")
        probe_side = postings.filter("x.looks").select(
            "token", all_tiles.alias("tile"), "x"
        )
        index_side = postings.select(
            "token", assigned_tile.alias("tile"), col("x").alias("y")
        )
        matches = (
            probe_side.join(index_side.hint("merge"), ["token", "tile"])
            .filter("x.group != y.group AND (NOT y.looks OR x.set_id < y.set_id)")
            .filter(self._may_link(col("x"), col("y")))
        )
        return _distinct_pairs(matches, "x.set_id", "y.set_id")

    def _may_link(self, x: Column, y: Column) -> Column:
        """Apply the candidate filters to two entries for the same shingle.

        Sets that meet the similarity threshold always pass at their first shared shingle.
        """
        sizes = x["size"], y["size"]
        remaining_sizes = x["size"] - x["position"], y["size"] - y["position"]
        hamming_distance = sum(
            bit_count(x[name].bitwiseXOR(y[name])) for name in _PARITY_COLUMNS
        )

        may_be_first_match = (x["previous"] == 0) | (x["previous"] != y["previous"])
        length_filter = 100 * least(*sizes) >= self._percent * greatest(*sizes)
        position_filter = self._suffices(least(*remaining_sizes), *sizes)
        suffix_filter = self._suffices(
            shiftright(sum(remaining_sizes) - hamming_distance, 1), *sizes
        )
        return (
            (x["set_id"] != y["set_id"])
            & may_be_first_match
            & length_filter
            & position_filter
            & suffix_filter
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        for side in "ab":
            sets = self._sets.select("set_id", "size", "tokens")
            pairs = lookup(
                pairs,
                sets.toDF(side, f"size_{side}", f"tokens_{side}"),
                [side],
                "inner",
            )
        overlap = F.size(array_intersect("tokens_a", "tokens_b")).cast("long")
        sizes = col("size_a"), col("size_b")
        return pairs.select(
            "a",
            "b",
            self._suffices(overlap, *sizes).alias("is_link"),
            (overlap / (sum(sizes) - overlap)).alias("similarity"),
        )

    def _suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return overlap * (100 + self._percent) >= self._percent * (size + other_size)


def _prefix_entries(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Emit an entry for each token with at least ``percent`` of its set at or after its position."""
    for batch in batches:
        for row_slice in slice_by_size(
            batch["tokens"].value_lengths(), _TOKENS_PER_SLICE
        ):
            sets = batch[row_slice]
            tokens = sets["tokens"].flatten().to_numpy()
            offsets = lengths_to_offsets(sets["tokens"].value_lengths().to_numpy())
            set_idx = np.repeat(np.arange(len(sets)), np.diff(offsets))
            sizes = sets["size"].to_numpy()[set_idx]
            ends = offsets[set_idx + 1]
            prefix_idx = np.flatnonzero(
                100 * (ends - np.arange(len(tokens))) >= percent * sizes
            )
            entries = {
                "token": tokens[prefix_idx],
                "set_id": sets["set_id"].take(set_idx[prefix_idx]),
                "size": sizes[prefix_idx],
                "position": sizes[prefix_idx] - (ends[prefix_idx] - prefix_idx),
                "previous": np.where(
                    prefix_idx > offsets[set_idx[prefix_idx]], tokens[prefix_idx - 1], 0
                ),
            }
            word_idx, bit_idx = np.divmod(
                mix64(tokens.view(np.uint64)) % (64 * len(_PARITY_COLUMNS)), 64
            )
            for word, name in enumerate(_PARITY_COLUMNS):
                running_xor = np.bitwise_xor.accumulate(
                    (word_idx == word).astype(np.uint64) << bit_idx
                )
                entries[name] = (
                    running_xor[ends[prefix_idx] - 1] ^ running_xor[prefix_idx]
                ).view(np.int64)
            yield pa.record_batch(entries)


def _distinct_pairs(rows: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return rows.select(
        least(left_col, right_col).alias("a"), greatest(left_col, right_col).alias("b")
    ).distinct()


def _set_group_key() -> Column:
    """Build the grouping key for a document's set. Empty sets never match, so each gets its own."""
    empty_set_key = concat_ws(":", lit("empty"), "doc_id", "text_hash")
    return when(col("n_shingles") == 0, empty_set_key).otherwise(F.hex("set_key"))


def _select_representatives(members: DataFrame, group: str) -> DataFrame:
    sort_key = struct(isnull("doc_id").alias("has_no_id"), "doc_id", "text_hash")
    return members.groupBy(group).agg(F.min(sort_key).alias("leader"))
