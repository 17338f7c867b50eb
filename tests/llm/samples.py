"""Synthetic documents and reference implementations shared across tests."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.corpus import TABLES
from landfall.runtime import create_local_df

# Names that collide with columns the operators create.
CONFLICTING_COLUMNS = """address bucket code component copy digest doc doc_key draw group_size hashes host keep_id kept
path rate repeat row row_id rule score shard size split start terms toxic variant verdict votes
words _doc_key _draw _rate _repeat _source _task a.b""".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words, one sentence per line."""
    rng = random.Random(seed)
    syllables = "an be co da el fi gu ho in ja ke lo mu ne or pa ri su te vo".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


EDGE_CASE_TEXTS = [
    (1, "Plain words in a row"),
    (2, "PLAIN WORDS IN A ROW"),
    (2, "PLAIN WORDS IN A ROW"),
    (3, "Ünïcode ΣΑΣ İ 😀 stays as it is"),
    (4, "ünïcode ΣΑΣ İ 😀 stays as it is"),
    (5, None),
    (6, ""),
    (7, " \t\n\x0b\x0c\r"),
    (8, "one"),
    (8, "the same id with another text"),
    (None, "two words"),
    (None, "two words"),
    (None, "one"),
    (-(2**62), "  a nul \x00 and <|endoftext|> é ́x it's 3.5\x1c\x85km "),
    (2**62 + 1, generate_prose(0, 60_000)),
    (2**62, generate_prose(0, 60_000) + " more"),
]


def create_documents_df(
    spark: SparkSession, texts: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) pairs. Length, language and source may be null."""
    rows = [
        (
            doc_id,
            text,
            text and "en",
            ["web", "news", None][len(text or "") % 3],
            len(text) if text else None,
        )
        for doc_id, text in texts
    ]
    return create_local_df(spark, rows, TABLES["documents"]).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def reference_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
