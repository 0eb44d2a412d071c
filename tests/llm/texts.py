"""Synthetic test text and pure Python reference implementations of the operators."""

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    """row doc place text_hash n_lines kept score component tile group start item salt
    repeated count""".split()
)

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def random_words(count, seed):
    rng = Random(seed)
    return [
        "".join(rng.choices("aeioulmnrstdé", k=rng.randint(2, 8))) for _ in range(count)
    ]


def random_text(num_words, seed):
    return " ".join(random_words(num_words, seed))


def replace_random_words(text, num_replacements, seed):
    """Return the text with `num_replacements` randomly chosen words replaced."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def shingle_set(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(_LOWER))
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard(left, right):
    return len(left & right) / len(left | right) if left and right else 0.0


def make_documents_df(spark, rows):
    return spark.createDataFrame(list(rows), DOCS_SCHEMA).coalesce(2)


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in CLASHING_COLUMNS))
