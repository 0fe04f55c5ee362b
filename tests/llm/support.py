"""Test helpers and small corpora. All texts are synthetic."""

import random

from setwright.literals import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu an er".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  two  spaces   and\ttabs\r\nand\x0bmore\x0c ",
    "It's ÉCOLE, ﬁne İstanbul ΟΔΟΣ straße é ́x a b c \x85d",
    "日本語のテキスト、空白なし。🙂🙂 𝔘𝔫𝔦 \U0010ffff",
    "nul\x00inside \x1c <s> </s> <unk> <0x41> <|endoftext|> x<|startoftext|>y ▁ �",
    "12345 3.14 1,000,000 a1b2",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" + " " * 37 + "=" * 41,
]


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def generate_long_text():
    """Generate a text larger than a single batch slice."""
    return " ".join([generate_text("long", 20_000)] * 20)


def documents(spark, texts, source="web"):
    return create_local_dataframe(
        spark,
        [(doc_id, text, source) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df, *columns):
    """Add the given columns, plus some with edge-case names that every operator must handle."""
    return df.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in (*columns, "original", "_route", "a.b")),
    )


def collect_by_id(df, id_column="doc_id"):
    return {row[id_column]: row for row in df.collect()}


def expected_components(ids, edges):
    """Map each id to its degree and the smallest id in its connected component."""
    neighbours = {node: set() for node in ids}
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    component_ids = {}
    for node in sorted(ids):
        stack = [node]
        while stack:
            if (current := stack.pop()) not in component_ids:
                component_ids[current] = node
                stack += neighbours[current]
    return {node: (len(neighbours[node]), component_ids[node]) for node in ids}
