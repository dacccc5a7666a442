"""Small tables of documents for the tests; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, slice int, fp string, size long, at string"


def documents(spark, texts, first=0):
    """Documents numbered from ``first``, with extra columns whose names the
    operators also use inside."""
    rows = [(i, t, "en", "src0", None, 1, "x", -1, None) for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Null, empty, blank, repeated and very long texts, and rows without an id."""
    texts = [None, "", " \t\n", "a", "same words here", "same  words\there", "same words here",
             "ümlaut ß 漢字 🎉 é", "x" * 5000, ("lorem ipsum dolor " * 40_000).strip()]
    more = [(None, "no id", None, None, None, None, None, None, None)] * 2
    return documents(spark, texts).union(spark.createDataFrame(more, SCHEMA))


def prose(seed, words, vocabulary=900):
    r = random.Random(seed)
    return " ".join("".join(r.choice(("ka", "lo", "mi", "ster", "un", "pre")) for _ in range(r.randint(1, 4)))
                    + str(r.randrange(vocabulary)) for _ in range(words))
