"""Document-level text quality signals, computed with built-in column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelake.llm.tables import sanitize_text

_WHITE_SPACE = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"
_WINDOW_WORDS = 3


def text_counts(text: str | Column = "text") -> Column:
    """Return a struct of counts for each text. All counts are 0 for null or blank text.

    - ``n_words``: words, delimited by ASCII whitespace.
    - ``word_chars``: code points in words.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_capitals``: characters from A to Z.
    - ``n_lines``: non-blank lines.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once.
    """

    def compute_counts(sanitized: Column) -> Column:
        words = F.array_remove(F.split(sanitized, f"[{_WHITE_SPACE}]+"), "")
        lines = F.filter(
            F.split(sanitized, "\n"), lambda line: line.rlike(f"[^{_WHITE_SPACE}]")
        )
        return _let(
            words,
            lambda ws: _let(lines, lambda ls: _build_counts_struct(sanitized, ws, ls)),
        )

    return _let(sanitize_text(text), compute_counts)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), body)[0]


def _build_counts_struct(text: Column, words: Column, lines: Column) -> Column:
    def count_chars(ascii_chars: str) -> Column:
        stripped = F.regexp_replace(text, f"[{ascii_chars}]+", "")
        return F.octet_length(text) - F.octet_length(stripped)

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_chars(_SYMBOLS),
        "n_capitals": count_chars("A-Z"),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorts the n-grams by a 64-bit hash to make duplicates adjacent: O(n log n) in the word count.
    """

    def hash_ngram(word: Column, start: Column) -> Column:
        next_words = (words[start + offset] for offset in range(1, _WINDOW_WORDS))
        return F.struct(
            F.xxhash64(word, *next_words).alias("hash"), start.alias("start")
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                F.get(ngrams, index + offset)["hash"] for offset in (-1, 1)
            )
            return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

        return F.filter(ngrams, is_duplicate)["start"]

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - _WINDOW_WORDS + 1, F.lit(0))
    )
    starts = _let(
        F.sort_array(F.transform(first_words, hash_ngram)), find_duplicate_starts
    )
    covered = F.transform(
        starts, lambda start: F.sequence(start, start + _WINDOW_WORDS - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered)))
