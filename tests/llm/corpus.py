"""Small made-up documents, odd ones included, and plain ways to split them."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")

ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "one two", "a  b", "tab\tand \n line", "\n\na b", " lead", "trail ",
    "don't 'stop' now", "x\x1cy\xa0z", "<|endoftext|> is text", "a\n\tb", "\tb", "\rb", "a\n\xa0b", "naïve café\n日本 語。", "a\0b c",
    "\r\nwindows\r\n", "!!! ### $$$", "12 345 6,789", "w" * 3000, "same " * 200,
]

SCHEMA = (
    "doc_id long, text string, lang string, token_ids string, fingerprint string, "
    "component_id string, score string, kept string, length string"
)


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Made-up sentences of random words."""
    rng = random.Random(seed)
    text = []
    for i in range(words):
        n = rng.randrange(vocabulary)
        text.append(f"{'bcdfgklmnprst'[n % 13]}{'aeiou'[n % 5]}{'lmnrst'[n % 6]}{'aeiou'[n // 7 % 5]}{n % 9 * 'n'}")
        if i % 9 == 8 or i == words - 1:
            text[-1] += "."
    return " ".join(text).replace(". ", ".\n", 1)


def documents() -> list[tuple[int, str | None]]:
    """Odd texts, prose with near and exact copies, and a passage that several share."""
    passage = prose(99, 60)
    texts = [
        *ODD_TEXTS,
        *(prose(i, 30 + 10 * i) for i in range(12)),
        *(prose(5, 80) for _ in range(5)),
        *(f"{prose(i, 40)} {passage} {prose(i + 50, 40)}" for i in range(20, 26)),
        *(prose(7, 400)[:-k] for k in range(1, 8)),
    ]
    return [(3 * i + 1, text) for i, text in enumerate(texts)]


def frame(spark, rows: list[tuple[int | None, str | None]]):
    """The rows as a table, with columns named like the operators' results."""
    return spark.createDataFrame([(*row, "en", *["x"] * 6) for row in rows], SCHEMA)


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def roots(ids: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    """The smallest id that each id reaches, by relabelling until nothing changes."""
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(found[a], found[b])
            if found[a] != least or found[b] != least:
                found[a] = found[b] = least
                changed = True
    return found
