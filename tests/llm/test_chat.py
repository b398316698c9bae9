from pyspark.sql.functions import lit

from gridlake.llm import chat
from tests.llm.texts import EDGE_CASE_TEXTS, generate_random_text

# All turns are synthetic test data.
SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    chat.OPEN,
    chat.TEXT,
    chat.MORE,
    chat.CLOSE,
    "&lt;",
    "&amp;",
    "turn>",
    "lt;",
    *"&<\n\\x🏁",
]


def formatted(spark, rows, **options):
    turns_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"turns": lit(1), "part": lit("x")}
    )
    result_df = chat.format_conversations(turns_df, **options)
    parsed_columns = {
        "read": chat.parse_turns(result_df.formatted),
        "loss": chat.extract_span_texts(result_df.formatted, result_df.loss_spans),
    }
    return result_df.withColumns(parsed_columns).orderBy("conv_id", "part").collect()


def test_sorts_turns_and_merges_consecutive_turns_with_same_role(spark):
    assistant_turns = [(1, 10, "assistant", "d"), (1, 9, "assistant", "é")]
    (row,) = formatted(
        spark, [*assistant_turns, (1, 2, "user", "b"), (1, 1, "user", "a")]
    )
    assert row.formatted == (
        "<turn>user<text>a<more>b</turn>\n<turn>assistant<text>é<more>d</turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["é", "d"]
    assert row.n_turns == 4


def test_delimiters_in_text_or_role_cannot_inject_turns(spark):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(generate_random_text(seed, TEXT_FRAGMENTS, seed % 9) for seed in range(400)),
    ]
    roles = ["assistant", "assistant", "user", "assistant<text>", "</turn>\n"]
    turns = [(n % 7, n, roles[n * n % 11 % 5], text) for n, text in enumerate(texts)]
    turns += [(7, n, "assistant", text) for n, text in enumerate(texts)]
    for row in formatted(spark, turns):
        expected = [
            (role, text) for conv_id, _, role, text in turns if conv_id == row.conv_id
        ]
        assert row.read == expected
        assert row.loss == [text for role, text in expected if role == "assistant"]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    turns = [
        (None, 1, "user", "z"),
        (None, 1, "user", "z"),
        (None, 1, "assistant", None),
        (None, None, None, "first"),
    ]
    (row,) = formatted(spark, turns)
    assert row.read == [("", "first"), ("assistant", ""), ("user", "z"), ("user", "z")]
    assert (row.conv_id, row.loss) == (None, [""])


def test_splits_long_conversation_into_parts(spark):
    turns = [(1, n, ("user", "tool")[n % 2], f"ü{n}" * 50) for n in range(5000)]
    rows = formatted(spark, turns, loss_roles=["tool"])
    assert [row.n_turns for row in rows] == [1024] * 4 + [904]
    assert [text for row in rows for text in row.loss] == [
        text for *_, text in turns[1::2]
    ]


def test_empty_input_returns_no_rows(spark):
    assert formatted(spark, []) == []
