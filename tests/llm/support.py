"""Shared helpers for the corpus tests."""

import random
import string

from pyspark.sql import DataFrame, Row


class TextGenerator(random.Random):
    """Seeded generator of synthetic text, varied enough to avoid accidental duplicate passages."""

    def __init__(self, seed: int):
        super().__init__(seed)
        lengths = [self.randint(2, 9) for _ in range(3000)]
        self.vocabulary = [
            "".join(self.choices(string.ascii_lowercase, k=length))
            for length in lengths
        ]

    def words(self, count: int) -> list[str]:
        return self.choices(self.vocabulary, k=count)

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def changed(self, words: list[str], count: int) -> str:
        """Join the words into a string, replacing `count` of them with random words."""
        positions = set(self.sample(range(len(words)), count))
        return " ".join(
            self.text(1) if i in positions else word for i, word in enumerate(words)
        )


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect the rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def generate_edge_case_texts(rng: random.Random, count: int) -> list[str]:
    """Generate short texts that test token boundaries: whitespace, apostrophes, digits, scripts."""
    fragments = [
        *"   \n\t\r\x0b\x1c\x85\xa0  \u3000'!…12aé日😀\0",
        "'s",
        "'ll",
        "the",
        "ing",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)]
