"""Small synthetic corpora for tests."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string"

# Covers null and blank text, duplicate rows, duplicate and null IDs, special characters and whitespace.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "Two Words"),
    (6, "ÄÖÜ İß 漢字 😀 a b a b \x00 ▁x"),
    (7, "the same row twice\nwith two lines"),
    (7, "the same row twice\nwith two lines"),
    (7, "another text under that id"),
    (None, "a text without an id"),
    (None, None),
    (-8, "x" * 70_000),
]


def frame(spark, rows, schema=DOCUMENT_SCHEMA):
    return spark.createDataFrame(rows, schema).coalesce(3)


def random_words(seed, n_words, vocabulary=5000):
    """Return a list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def random_text(
    seed,
    n_words,
    syllables=(
        "ta",
        "ne",
        "ri",
        "son",
        "mel",
        "ka",
        "du",
        "for",
        "in",
        "es",
        "ol",
        "bra",
    ),
):
    """Generate prose-like text with variable-length words, twenty per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.choice((1, 1, 2, 3, 3, 4))))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 20]).capitalize() + "."
        for start in range(0, n_words, 20)
    )


def with_clashing_columns(docs_df):
    """Add columns whose names collide with the operators' internal columns."""
    names = "text_hash row place slot fact_id gone spans is_edited count kept words shard fingerprint is_first".split()
    return docs_df.selectExpr("*", *(f"'{name}' AS {name}" for name in names))


def sort_by_repr(rows):
    return sorted(map(tuple, rows), key=repr)
