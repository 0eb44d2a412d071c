"""Label crawled pages by content to train a filter that classifies pages by URL alone.

These are weak labels for otherwise unlabelled crawls, computed with DataFrame functions only. Each
URL template aggregates many pages, so some label noise is acceptable.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keywords for gambling, drug, adult and spam sites, whose text may pass the other quality checks.
SPAM_WORDS = r"\b(?:casino|bets|poker|pills|viagra|adult|porn|spam)\b"

_MARKUP = r"(?is)<(script|style|nav)\b.*?(?:</\1>|\z)|<[^>]*+>?"


def label_pages(
    pages: DataFrame,
    min_words: int = 20,
    min_distinct_ratio: float = 0.1,
    min_letter_ratio: float = 0.6,
    spam_regex: str = SPAM_WORDS,
) -> DataFrame:
    """Return each page's ``url`` and a ``bad`` flag for short, repetitive, garbled or spam content.

    The ratios are distinct words to all words, and letters to non-whitespace characters, in the
    visible text. Null html yields a null label. Duplicates are kept and extra columns are ignored.
    """
    words = F.regexp_extract_all(
        F.regexp_replace("html", _MARKUP, " "), F.lit(r"\S++"), 0
    )
    df = pages.select(
        "url", F.col("html").rlike(spam_regex).alias("is_spam"), words.alias("words")
    )
    word_count = F.size("words")
    characters = F.array_join("words", "")
    letter_count = F.length(F.regexp_replace(characters, r"[^\p{L}\p{M}]++", ""))
    is_bad = (
        F.col("is_spam")
        | (word_count < min_words)
        | (F.size(F.array_distinct("words")) < min_distinct_ratio * word_count)
        | (letter_count < min_letter_ratio * F.length(characters))
    )
    return df.select("url", F.when(F.isnotnull("words"), is_bad).alias("bad"))
