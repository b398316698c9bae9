"""Order MinHash fingerprints (Marçais, DeBlasio, Pandey and Kingsford, 2019), as Spark expressions.

Standard MinHash treats a text as a set. Order MinHash counts each occurrence of a k-mer separately
and compares the selected k-mers in text order, so moving or repeating passages lowers the
similarity, just as it increases the edit distance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from gridlake.llm.arrays import count_below, let, map_runs, find_matches
from gridlake.llm.frames import with_fields

# Thai, kana and Han are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0e7f\u3040-\u9fff"
WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]{{1,32}}|[{_UNSPACED_SCRIPT_RANGES}]"

# Each k-mer is packed into a long, with its hash in the high bits and its position in the low bits,
# so a numeric sort orders by hash, then position.
_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def with_signature(
    docs: DataFrame, k: int = 2, tuple_size: int = 2, length: int = 64
) -> DataFrame:
    """Add a ``signature`` column computed from the full ``text``, without a shuffle."""
    signature_col = signature(col("text"), k, tuple_size, length)
    return with_fields(docs, struct(signature_col.alias("signature")))


def signature(
    text: Column, k: int = 2, tuple_size: int = 2, length: int = 64
) -> Column:
    """Return an array of ``length`` ints, each hashing ``tuple_size`` minimal k-mers in text order.

    A k-mer is ``k`` consecutive words plus their occurrence index. A text with fewer words has one
    k-mer, so null, empty and blank texts share a signature. Whitespace differences are ignored.

    Each signature slot ranks the k-mers by walking a hash ring from one of ``length`` evenly spaced
    origins, so all slots share a single sort.
    """
    if min(k, tuple_size, length) < 1:
        raise ValueError("k, tuple_size and length must be positive")
    origins = lit([(slot << 64) // length - (1 << 63) for slot in range(length)])

    def hash_tuple(ring: Column, start: Column) -> Column:
        selected = (ring[(start + step) % size(ring)] for step in range(tuple_size))
        unpacked = (
            struct(_unpack_position(c).alias("at"), _unpack_hash(c).alias("kmer"))
            for c in selected
        )
        return F.hash(sort_array(array(*unpacked))["kmer"])

    def compute_slots(ring: Column) -> Column:
        start_indices = transform(origins, lambda origin: count_below(ring, origin))
        return transform(start_indices, lambda start: hash_tuple(ring, start))

    kmers = let(
        find_matches(text, WORD_PATTERN), lambda words: _extract_kmers(words, k)
    )
    return let(sort_array(let(sort_array(kmers), _rehash_by_occurrence)), compute_slots)


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signature slots, from 0 to 1. Identical texts score 1."""
    matches = F.filter(
        zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return size(matches) / size(left)


def signature_to_hex(signature_col: Column) -> Column:
    """Encode a signature as a string with eight lowercase hex digits per int."""
    unsigned = transform(
        signature_col, lambda slot: slot.cast("long").bitwiseAND(0xFFFFFFFF)
    )
    return lower(array_join(transform(unsigned, lambda n: lpad(F.hex(n), 8, "0")), ""))


def _extract_kmers(words: Column, k: int) -> Column:
    positions = sequence(lit(0), greatest(size(words) - k, lit(0)))
    return transform(
        positions,
        lambda pos: _pack_kmer(xxhash64(*(get(words, pos + i) for i in range(k))), pos),
    )


def _rehash_by_occurrence(kmers: Column) -> Column:
    """Rehash each sorted k-mer with its zero-based occurrence index in the text."""
    occurrences = flatten(
        map_runs(
            kmers,
            _unpack_hash,
            lambda start, end: sequence(lit(0), end - start, lit(1)),
        )
    )
    return zip_with(
        kmers,
        occurrences,
        lambda c, n: _pack_kmer(xxhash64(_unpack_hash(c), n), _unpack_position(c)),
    )


def _pack_kmer(kmer_hash: Column, position: Column) -> Column:
    return kmer_hash.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)


def _unpack_hash(kmer: Column) -> Column:
    return shiftright(kmer, _POSITION_BITS)


def _unpack_position(kmer: Column) -> Column:
    return kmer.bitwiseAND(_POSITION_MASK)
