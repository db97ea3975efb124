"""Small test corpora and brute-force reference implementations for the text operators."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chaintally.operators.small import literal_table

# Column names that the operators use internally.
CLASHING_COLUMNS = "row digest place tag key number size rank winner matches node label score count".split()


def random_text(seed, num_words: int) -> str:
    """Generate synthetic words from a vocabulary large enough that seeds share no phrases."""
    rng = random.Random(seed)
    syllables = "an ber ce do en für ga he in jo ka lé mi ño or pa".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def apply_random_edits(text: str, seed, num_edits: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with nulls, empty, blank and very long texts, a duplicate row and a duplicate ID."""
    texts = [
        None,
        None,
        "",
        " \n\t",
        "x",
        "ΣΑΣ İ 😀\0",
        random_text("long", 120_000),
        "z" * 300_000,
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_row = (first_id + 20, random_text("twice", 60))
    duplicate_id_rows = [
        (first_id + 21, random_text("one", 60)),
        (first_id + 21, random_text("other", 60)),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        (None, random_text("nameless", 60)),
        (None, None),
    ]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return literal_table(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in [*CLASHING_COLUMNS, "odd name.1"]}
    )


def word_shingles(words: list[str], width: int = 5) -> Counter:
    return Counter(tuple(words[i : i + width]) for i in range(len(words) - width + 1))


def brute_force_contamination(
    records: Iterable[tuple], items: Iterable[tuple]
) -> list[tuple]:
    """Compare all document-item pairs and return those matching at least 80% of the item's shingles."""

    def distinct_shingles(text: str | None) -> set:
        return set(word_shingles(re.findall(r"[^\W_]+", (text or "").lower())))

    shingled_items = [(item_id, distinct_shingles(text)) for item_id, text in items]
    matches = []
    for doc_id, text in records:
        doc_shingles = distinct_shingles(text)
        for item_id, item_shingles in shingled_items:
            if (
                item_shingles
                and (overlap := len(item_shingles & doc_shingles)) / len(item_shingles)
                >= 0.8
            ):
                matches.append(
                    (
                        doc_id,
                        item_id,
                        overlap,
                        len(item_shingles),
                        overlap / len(item_shingles),
                    )
                )
    return matches


def brute_force_clusters(
    texts: Iterable[str | None], threshold: float = 0.8
) -> dict[str, frozenset]:
    """Map each distinct text to its near-duplicate cluster by comparing all pairs."""
    shingle_counts = {}
    for text in {text or "" for text in texts}:
        words = text.lower().split()
        shingle_counts[text] = (
            word_shingles(words, min(5, len(words))) if words else Counter()
        )
    sizes = {text: counts.total() for text, counts in shingle_counts.items()}
    clusters = {text: frozenset([text]) for text in shingle_counts}
    for left, right in combinations(sorted(shingle_counts, key=sizes.get), 2):
        if sizes[left] and not shingle_counts[left].keys().isdisjoint(
            shingle_counts[right].keys()
        ):
            overlap = (shingle_counts[left] & shingle_counts[right]).total()
            if overlap / (sizes[left] + sizes[right] - overlap) >= threshold:
                merged = clusters[left] | clusters[right]
                clusters |= dict.fromkeys(merged, merged)
    return clusters
