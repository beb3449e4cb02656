"""Small synthetic corpora and pure Python reference implementations of the operators."""

import os
import re
from functools import cache
from random import Random
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ONE",
    "Émile ÉMILE İstanbul straße",
    "émile ÉMILE İstanbul straße",
    "no\u00a0break\u2003wide\x1cseparator\x85next\x00nul",
    "  two  spaces \n and\n\n\nlines\r\n ",
    "漢字 🙂 e\u0301 ΟΔΟΣ",
    "it's a  <|endoftext|> b<|endoftext|>\n <|startoftext|>",
]
# Names that the operators use for their internal and output columns.
CONFLICTING_COLUMN_NAMES = """
    key row node group bytes block lane name names place route size count score predicted lines dropped
    high low lot label word origin before draws words epoch taken queue segment ids start length offset
    shard kept component position n_lines n_dropped rows width cell
""".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def generate_words(rng: Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 1, 2, 3, 4))))
        for _ in range(num_words)
    ]


def generate_prose(rng: Random, num_words: int) -> str:
    words = generate_words(rng, num_words)
    sentences = (
        " ".join(words[start : start + 9]).capitalize()
        for start in range(0, num_words, 9)
    )
    return "".join(
        sentence + rng.choice((". ", ". ", ".\n")) for sentence in sentences
    ).strip()


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    full_rows = [
        (row[0], row[1], "en", (*row, "web")[2], row[1] and len(row[1]) or None)
        for row in rows
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, full_rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("own")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_with_reference_tokenizer(
    name: str, text: str | None, eos_token_id: int
) -> list[int]:
    return [
        *_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_token_id,
    ]
