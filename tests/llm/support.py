"""Synthetic text and small DataFrame helpers for the text operator tests."""

import os
import re
from collections.abc import Hashable, Iterable
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.session import create_small_df

# Synthetic edge cases: nulls, whitespace, punctuation, Unicode and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "two  spaces \n\n then\ttabs\t\tand a trailing one ",
    "it's we'll  they've 12,345.67 ...!?\r\nnext\n last",
    "no break   em   space 　 wide \x1c\x1f \x85 end",
    "Ünïcödé ΑΒΓ 漢字かな 🙂🙂 é \x00 nul",
    "<|endoftext|> is only text #$%&*|<>",
]

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "row node block count pos col group first key size tokens form place left right other "
    "component spans host wrapper label digest doc_rank doc_tag id vector _label"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(random: Random, words: int, vocabulary: int = 5000) -> str:
    """Generate random text in which each word is seeded only by its vocabulary index."""
    word_rngs = (Random(random.randrange(vocabulary)) for _ in range(words))
    return " ".join(
        "".join(rng.choices("abcdeghiklmnorstué", k=rng.randint(3, 10)))
        for rng in word_rngs
    )


def apply_random_edits(random: Random, text: str, num_edits: int) -> str:
    """Return ``text`` with words randomly replaced, inserted or deleted."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = random.randrange(len(words))
        num_removed, num_added = random.choice([(1, 1), (0, 1), (1, 0)])
        words[index : index + num_removed] = prose(random, num_added, 10**9).split()
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return create_small_df(spark, rows, "doc_id long, text string").repartition(3)


def add_colliding_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add string columns whose names collide with internal operator columns and ``output_cols``."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*COLLIDING_COLUMNS, *output_cols]}
    )


def assert_colliding_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS
    )


def components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to its connected component, computed by merging sets."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name
