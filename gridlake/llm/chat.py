"""Spark expressions that render conversations as training text with a loss mask.

Consecutive turns with the same role share a block, and each block ends with a newline::

    <turn>user<text>Hello<more>Anybody there?</turn>
    <turn>assistant<text>Yes.</turn>

If a marker appears in a role or text, its ``<`` is escaped as ``&lt;``. An ``&`` that would be
parsed as an escape sequence becomes ``&amp;``. This prevents turn injection and ensures that all
text round-trips.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    encode,
    flatten,
    floor,
    get,
    greatest,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from gridlake.llm.arrays import indices, let, map_runs, running_totals
from gridlake.llm.frames import with_fields

OPEN = "<turn>"
TEXT = "<text>"
MORE = "<more>"
CLOSE = "</turn>"
_END_OF_BLOCK = f"{CLOSE}\n"

TURNS_PER_PART = 1024


def format_conversations(
    turns: DataFrame,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns one row per ``conv_id`` and ``part``, with ``n_turns``, the ``formatted`` text and its
    ``loss_spans``: the ``start`` and exclusive ``end``, in code points, of each text whose role is
    in ``loss_roles``. Part 0 holds the turns numbered below ``turns_per_part``, part 1 the next
    range, and so on. This distributes very long conversations across tasks and keeps rows small.

    Turns are sorted by number (nulls first), then by role and text. Duplicate rows are kept. A null
    role or text becomes an empty string, and rows with a null ``conv_id`` form one conversation.
    """
    part = get_part_index(col("turn"), turns_per_part).alias("part")
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    grouped_df = turns.groupBy("conv_id", part).agg(
        count("*").alias("n_turns"),
        sort_array(collect_list(struct("turn", role, text))).alias("turns"),
    )
    escaped = transform(
        "turns", lambda turn: _make_turn(escape(turn["role"]), escape(turn["text"]))
    )

    def render(sorted_turns: Column) -> Column:
        return struct(
            _render_blocks(sorted_turns).alias("formatted"),
            _loss_spans(sorted_turns, loss_roles).alias("loss_spans"),
        )

    return with_fields(grouped_df, let(escaped, render)).drop("turns")


def get_part_index(turn: Column, turns_per_part: int = TURNS_PER_PART) -> Column:
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    return greatest(floor(turn / turns_per_part), lit(0))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""

    def parse_block(block: Column) -> Column:
        role = unescape(substr(substring_index(block, TEXT, 1), lit(len(OPEN) + 1)))
        texts = split(substring_index(block, TEXT, -1), MORE)
        return let(
            role, lambda r: transform(texts, lambda text: _make_turn(r, unescape(text)))
        )

    blocks = array_remove(split(formatted, _END_OF_BLOCK), "")
    return flatten(transform(blocks, parse_block))


def extract_span_texts(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of each span."""

    # UTF-32 uses four bytes per code point, so a span can be located without scanning the text.
    # Decoding strips one leading byte order mark, so prepend one to keep the span intact.
    def extract(utf32: Column, span: Column) -> Column:
        content = substring(
            utf32, span["start"] * 4 + 1, (span["end"] - span["start"]) * 4
        )
        return unescape(decode(concat(lit(b"\x00\x00\xfe\xff"), content), "UTF-32"))

    encoded = encode(formatted, "UTF-32")
    return let(
        encoded, lambda utf32: transform(spans, lambda span: extract(utf32, span))
    )


def escape(text: Column) -> Column:
    markers = "|".join(marker.removeprefix("<") for marker in (OPEN, TEXT, MORE, CLOSE))
    amp_escaped = regexp_replace(text, "&(?=lt;|amp;)", "&amp;")
    return regexp_replace(amp_escaped, f"<(?={markers})", "&lt;")


def unescape(text: Column) -> Column:
    return replace(replace(text, lit("&lt;"), lit("<")), lit("&amp;"), lit("&"))


def _make_turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _render_blocks(turns: Column) -> Column:
    def render_block(first: Column, last: Column) -> Column:
        header = concat(lit(OPEN), turns[first]["role"], lit(TEXT))
        texts = transform(sequence(first, last), lambda i: turns[i]["text"])
        return concat(header, array_join(texts, MORE), lit(_END_OF_BLOCK))

    return array_join(map_runs(turns, lambda turn: turn["role"], render_block), "")


def _loss_spans(turns: Column, loss_roles: Collection[str]) -> Column:
    def get_offset_delta(turn: Column, i: Column) -> Column:
        """Return the distance from the end of the previous turn's text to the end of this one."""
        header_length = length(turn["role"]) + len(OPEN + TEXT)
        return length(turn["text"]) + (
            when(i == 0, header_length)
            .when(turn["role"] == get(turns, i - 1)["role"], len(MORE))
            .otherwise(header_length + len(_END_OF_BLOCK))
        )

    def make_span(turn: Column, end: Column) -> Column:
        return struct((end - length(turn["text"])).alias("start"), end.alias("end"))

    loss_indices = F.filter(
        indices(turns), lambda i: turns[i]["role"].isin(list(loss_roles))
    )
    end_offsets = let(transform(turns, get_offset_delta), running_totals)
    return let(
        end_offsets,
        lambda ends: transform(loss_indices, lambda i: make_span(turns[i], ends[i])),
    )
