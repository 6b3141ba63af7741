"""Cleaning documents line by line, and rejecting those of which too little is left.

Each line is judged on its own: a line without punctuation towards its end, that is
mostly separators or symbols, that repeats one word, or that states a licence
or another notice is removed.  A document that loses too many of its words this
way is rejected, as are very short ones and those that mostly repeat themselves.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from marginscope.llm.arrow import keyed, map_batches
from marginscope.llm.words import repeated_words, split_words, word_hashes

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\r\x0b\x0c"
# Prose ends a sentence, or a part of one, within so many words.
SENTENCE_WORDS = 25
# Whatever ends a sentence in any script, Tibetan included, and what may stand after it.
SENTENCE_ENDS = frozenset(
    regex.findall(r"\p{Sentence_Terminal}", "".join(map(chr, range(0x20000)))) + list("།༎༏༐༑༔…:;\"'”’»)]」』）")
)
# Scripts that end sentences with a space or a new line.
UNMARKED = regex.compile(r"[\p{Thai}\p{Lao}\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Viet}]")

# Words that separate the entries of a menu rather than say something.
SEPARATORS = frozenset("| » « > < › ‹ · • / \\ - – —".split())
SEPARATOR_SHARE = 0.2
NOISY_SHARE = 0.3
SAME_WORD_SHARE = 0.3

# Notices that pages carry whatever they are about.
NOTICE = re.compile(
    r"all rights reserved|licen[cs]ed under|released under the|creativecommons\.org"
    r"|privacy policy|terms of (?:use|service)|cookie (?:policy|settings)|accept (?:all )?cookies"
    r"|javascript (?:is|must be) |subscribe to our newsletter",
    re.IGNORECASE,
)
NOTICE_WORDS = 40
# Two or more marks after a word, other than dots.
_NOISE = re.compile(r"[#*$%&|<>!?~^=+_]{2,}(?:\s|$)")

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, clean_text string"
)


def clean_documents(
    docs: DataFrame,
    *,
    least_words: int = 20,
    most_repeated: float = 0.30,
    repeat_window: int = 8,
    most_lost: float = 0.60,
) -> DataFrame:
    """Counts, verdict and cleaned text of every row of ``docs``.

    Per ``doc_id``: the number of words, of characters in words, of symbols, of
    lines equal to an earlier one, and of words in repeated windows;
    ``base_failed`` if there are too few words or too many repeated ones;
    ``clean_text`` without the lines that fail a rule; ``kept`` unless the base
    check failed or more than ``most_lost`` of the words went.  A null text is
    empty, and fails.  Other columns are ignored.
    """
    rows = docs.select("doc_id", "text")
    names = [part.split()[0] for part in SCHEMA.split(", ")]

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        found: list[list] = [[] for _ in names]
        for text in batch.column("text").to_pylist():
            text = text or ""
            words = split_words(text)
            lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
            repeated = repeated_words(word_hashes(words), repeat_window)
            failed = len(words) < least_words or repeated > most_repeated * len(words)
            good = [line for line in text.split("\n") if line_passes(line)]
            clean = "\n".join(good)
            left = len(split_words(clean))
            row = (
                len(words),
                len(text) - sum(map(text.count, WHITE_SPACE)),
                sum(map(text.count, SYMBOLS)),
                len(lines) - len(set(lines)),
                repeated,
                failed,
                not failed and left >= (1 - most_lost) * len(words),
                clean,
            )
            for column, value in zip(found, row, strict=True):
                column.append(value)
        types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.string()]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, found, types)], ["doc_id", *names]
        )

    return map_batches(rows, judge, keyed(rows, SCHEMA))


def line_passes(line: str) -> bool:
    """Whether a line reads like text.  Lines without words separate paragraphs and pass."""
    words = line.split()
    if not words:
        return True
    if not any(word[-1] in SENTENCE_ENDS for word in words[-SENTENCE_WORDS:]):
        # Elsewhere in such a script, the other rules decide.
        if 2 * len(UNMARKED.findall(line)) <= sum(map(len, words)):
            return False
    if sum(word in SEPARATORS for word in words) > SEPARATOR_SHARE * len(words):
        return False
    if len(_NOISE.findall(line)) > NOISY_SHARE * len(words):
        return False
    same = np.count_nonzero([a == b for a, b in zip(words, words[1:], strict=False)])
    if same > SAME_WORD_SHARE * len(words):
        return False
    return len(words) > NOTICE_WORDS or not NOTICE.search(line)
