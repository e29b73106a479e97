"""Small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from itertools import product

DOCUMENTS_SCHEMA = "doc_id long, text string"
SYLLABLES = {
    "north": ["ka", "lo", "mi", "ne", "su", "ta", "vi", "ho"],
    "south": ["bré", "dou", "fan", "gué", "pli", "ros", "xe", "zu"],
    "west": ["yth", "wor", "qua", "jib", "cym", "ost", "ugg", "eel"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "one",
    "Two  WORDS ",
    " ÉCOLE naïve\xa0café \u2003 \nİstanbul 漢字かな交じり文 😀\x00\x1f\U0010fffd ▁mark",
    "it's  they'll\n\n  <|endoftext|>  <s> </s> <0x41> \x85 x\u3000 y",
    "a" * 3000 + " " * 37 + "=" * 500,
    "long text, again and again. " * 12_000,
]
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [1.0, float("-inf")],
]


def generate_text(rng: random.Random, n_words: int, language: str = "north") -> str:
    """Generate sentences with a Zipf-like word frequency distribution, as in natural text."""
    vocabulary = [
        "".join(parts)
        for size in (1, 2, 3)
        for parts in product(SYLLABLES[language], repeat=size)
    ]
    words = rng.choices(
        vocabulary, [1 / (rank + 3) for rank in range(len(vocabulary))], k=n_words
    )
    sentences = (" ".join(words[start : start + 11]) for start in range(0, n_words, 11))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts, followed by a duplicate row, a duplicate id and null ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (5, "a second text for this id"),
        (None, "no id"),
        (None, None),
    ]


def with_conflicting_columns(df, *column_names: str):
    """Add columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'mine' AS {name}" for name in column_names))
