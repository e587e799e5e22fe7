"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from tapehouse.sources.scratch import create_summary_df

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}

# Names that collide with the operators' output and intermediate columns.
CLASHING_NAMES = (
    "ids start length count score kept n_words size tokens group bucket shard label document "
    "cuts features component_id sequence_id offset"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  leading and   inner and trailing  ",
    "line\nbreaks\r\nand\ttabs\n\n",
    "a▁marker ▁▁ inside▁",
    "no break wide\u0085next\x1fline",
    "ÉCOLE é ́x ΟΔΟΣ İstanbul 漢字かな 🙂🙂 \x00 nul",
    "it's <s> </s> <unk> <|endoftext|> x<|startoftext|>y 12345",
    " " * 41 + "far",
    "x" * 20_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words with almost no n-gram overlap between seeds."""
    rng = random.Random(f"prose {seed}")
    syllables = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(syllables, k=rng.randint(1, 4)))

    return [generate_word() for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    return " ".join(generate_words(seed, count))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with edge-case texts, a very long text, a duplicate, and extreme and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(1, 30_000)]))
    duplicate = (50, generate_text(2, 60))
    return [
        *rows,
        duplicate,
        duplicate,
        (-(2**63), "lowest"),
        (2**63 - 1, "top"),
        (None, "no id"),
    ]


def documents(spark, rows, num_partitions: int = 3):
    """Build a repartitioned DataFrame from ``(doc_id, text[, lang[, source]])`` rows.

    Extra columns from ``CLASHING_NAMES`` are added to expose column name collisions.
    """
    padded_rows = [(*row, None, None)[:4] for row in rows]
    df = create_summary_df(spark, padded_rows, DOCUMENT_COLUMNS).repartition(
        num_partitions
    )
    return df.selectExpr("*", *(f"'other' AS `{name}`" for name in CLASHING_NAMES))


def make_labels_df(spark, rows):
    return create_summary_df(spark, rows, {"doc_id": "bigint", "label": "int"})
