"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.frames import create_small_dataframe

SYLLABLES = "ka lo mi ru te sa no vi pe du".split()
# Column names that collide with those the operators use internally.
CLASHING_COLUMNS = (
    "id row count size start length kept n_words words host score label group root seed spans parts others epoch "
    "position offset rank ids piece _salt _section row.text"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(
    seed: int | str, num_words: int, syllables: list[str] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new, unique words."""
    words = words_of(text)
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12 34 !!",
    "no break wide\x1fspaces\x85 nul\x00byte",
    "İstanbul ΟΔΟΣ Kelvin é J̌ 𝒳𝒴 日本語のテキスト 😀😀",
    "it's a.b, c., 's '. <|endoftext|> x<|endoftext|>. <|ENDOFTEXT|> ́a",
    "w" * 30_000,
    "echo " * 3_000,
    generate_text("very long", 60_000),
]


def corpus(
    spark: SparkSession, texts: Iterable[str | None], **overrides: Iterable
) -> DataFrame:
    """Build a documents table including ``CLASHING_COLUMNS``. ``doc_id``, ``lang`` and ``source`` can be overridden."""
    texts = list(texts)
    columns = {
        "doc_id": range(len(texts)),
        "lang": [None] * len(texts),
        "source": [None] * len(texts),
        **overrides,
    }
    rows = zip(columns["doc_id"], texts, columns["lang"], columns["source"])
    df = create_small_dataframe(
        spark, rows, "doc_id long, text string, lang string, source string"
    ).repartition(3)
    extra_columns = {name: F.lit("extra") for name in CLASHING_COLUMNS}
    return df.withColumns({"n_chars": F.length("text").cast("long"), **extra_columns})


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int, Row]:
    rows = df.collect()
    assert len({row[id_column] for row in rows}) == len(rows)
    return {row[id_column]: row for row in rows}


def connected_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]
