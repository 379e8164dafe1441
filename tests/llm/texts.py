"""Small document tables for tests, with rows that are odd in every way."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, row int, label string"
LONG = "word " * 30_000

# Made-up documents for the tests.
ODD = [(1, "One fish, two fish", "en", "a"), (2, "One  fish,\ttwo\nfish ", "en", "b"), (3, None, None, None),
       (4, "", "en", "a"), (5, " \n ", "fr", "a"), (6, LONG, "en", "a"), (7, LONG + "end", "en", None),
       (8, "é   漢字 <|endoftext|> \x1c", "fr", "b"), (9, "One fish, two fish", "en", "a"),
       (9, "One fish, two fish", "en", "a"), (None, "without an id", "en", "c"), (None, None, None, None)]


def documents(spark, rows=None):
    """Documents of doc_id, text, lang and source, with other columns whose names operators use themselves."""
    return spark.createDataFrame([(*r, len(r[1] or ""), "k", 1, None) for r in (ODD if rows is None else rows)], SCHEMA)
