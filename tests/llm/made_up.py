"""Synthetic text generators and plain Python reference implementations shared by the operator tests."""

import random
from collections.abc import Iterable

from millrace.llm.words import PUNCTUATION

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "id",
    "row",
    "rank",
    "kept",
    "text_hash",
    "words",
    "hash",
    "line",
    "score",
    "count",
    "a.b",
]
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()


def random_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate ``num_words`` random words. Texts from different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the words at ``positions`` with ``mark`` followed by the word's index."""
    return " ".join(
        f"{mark}{index}" if index in positions else word
        for index, word in enumerate(text.split(" "))
    )


def plain(text: str | None) -> list[str]:
    """Split text into lowercase words, stripping leading and trailing punctuation."""
    return [
        word
        for word in (word.strip(PUNCTUATION) for word in (text or "").lower().split())
        if word
    ]


def shingles(words: list, width: int = 5) -> set[tuple]:
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component, computed by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}
