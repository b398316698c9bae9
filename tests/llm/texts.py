"""Small synthetic corpora for tests."""

import os
import random
import re
from pathlib import Path

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Synthetic edge cases: nulls, whitespace, Unicode, control characters and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "one",
    "two words",
    "  a   b \n\n c\u00a0 d\u2003 e\u3000\u3000 f\x1c g\x85 h\x0b\x0c  ",
    "It's 3.14, isn't it? We'll see: 1,000,000 times!!! DON'T 'S",
    "Ünïcödé à İstanbul ΣΑΣ ß e\u0301 \u0301x ſ \u212a",
    "日本語のテキスト、空白なし。 한국어 ไทย עברית 🏁🏎\ufe0f \U0001e4d0\U00011f02x",
    "\ufeff\x00 nul \x00\x7f\ufffd \u2028",
    "a<|endoftext|>b  <|startoftext|> <|ENDOFTEXT|> <s></s><unk> <0x41>",
    "a" * 301 + " " * 77 + "ab" * 150 + "\n" * 9 + "=" * 203,
]


def generate_prose(seed: int, words: int = 120) -> str:
    """Generate sentences and lines of pseudo-words, with almost no phrase overlap across seeds."""
    rng = random.Random(seed)
    syllables = [a + b for a in "bdfgklmnprstv" for b in "aeiou"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for _ in range(words)
    ).strip()


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with randomly chosen words replaced or deleted."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], [f"edit{rng.randrange(10**6)}"]])
    return " ".join(words)


def generate_random_text(seed: int, fragments: list[str], num_fragments: int) -> str:
    return "".join(random.Random(seed).choices(fragments, k=num_fragments))


def make_documents_df(spark, texts, ids=None, sources=None):
    """Build a ``documents`` DataFrame, defaulting to sequential IDs from 0 and a single source."""
    columns = [
        list(range(len(texts))) if ids is None else ids,
        texts,
        [None] * len(texts),
        sources or ["example.org"] * len(texts),
        [None if text is None else len(text) for text in texts],
    ]
    return spark.createDataFrame(pa.table(columns, schema=DOCUMENTS_SCHEMA))


def collect_column(df, column):
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        row[column]
        for row in sorted(df.toArrow().to_pylist(), key=lambda r: r["doc_id"])
    ]


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))
