"""Text cleaning and text-shape expressions.

Three cleaning profiles are offered because downstream features were
defined on different cleanings:

* ``ascii``  - lower-case, markup/links/addresses replaced by a space, and
  everything but ``a-z0-9``, white space and ``. , ! ?`` replaced by a space.
* ``punct``  - markup and links deleted, everything but Unicode letters,
  digits, underscore, white space and ``. ! , ? -`` deleted, lower-cased last.
* ``words``  - lower-case, links/addresses/markup replaced by a space, and
  everything but ASCII letters, digits, underscore and white space replaced.

Each ends by collapsing runs of white space to one space and trimming.
All are JVM-side regular expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import safe_div
from .wordlists import NEGATIVE_WORDS, POSITIVE_WORDS

_TAG = r"<[^>]+>"


def _squash(c: Column, unicode_space: bool = False) -> Column:
    pattern = r"(?U)\s+" if unicode_space else r"\s+"
    return F.trim(F.regexp_replace(c, pattern, " "))


def clean_ascii(text: Column) -> Column:
    c = F.lower(F.coalesce(text, F.lit("")))
    c = F.regexp_replace(c, _TAG, " ")
    c = F.regexp_replace(c, r"(?U)http\S+|www\.\S+", " ")
    c = F.regexp_replace(c, r"(?U)\S+@\S+", " ")
    c = F.regexp_replace(c, r"(?U)[^a-z0-9\s.,!?]", " ")
    return _squash(c, unicode_space=True)


def clean_punct(text: Column) -> Column:
    c = F.coalesce(text, F.lit(""))
    c = F.regexp_replace(c, _TAG, "")
    c = F.regexp_replace(c, r"(?U)http\S+|www\S+", "")
    c = F.regexp_replace(c, r"(?U)[^\p{L}\p{N}_\s.!?,\-]", "")
    c = F.lower(c)
    return _squash(c, unicode_space=True)


def clean_words(text: Column) -> Column:
    lowered = F.lower(text)
    c = F.regexp_replace(lowered, r"https?://\S+|www\.\S+", " ")
    c = F.regexp_replace(c, r"(?<!\S)\S+@\S+\.\S+", " ")  # an address takes its whole word, so only word starts are tried
    c = F.regexp_replace(c, _TAG, " ")
    # Most texts hold none of these, which a plain search tells much faster than the patterns.
    marked = reduce(or_, [F.contains(lowered, F.lit(mark)) for mark in ("http", "www.", "@", "<")])
    return F.trim(F.regexp_replace(F.when(marked, c).otherwise(lowered), r"\W+", " "))


PROFILES = {"ascii": clean_ascii, "punct": clean_punct, "words": clean_words}


def clean_text(text: Column, profile: str = "words") -> Column:
    return PROFILES[profile](text)


def whitespace_pieces(text: Column) -> Column:
    """Pieces of text (NULL read as '') split on runs of white space.

    '' gives 1 and leading or trailing white space adds a piece.
    """
    return F.size(F.split(F.coalesce(text, F.lit("")), r"\s+")).cast("int")


def space_tokens(cleaned: Column) -> Column:
    """Space-separated tokens of already cleaned text."""
    return F.split(cleaned, " ")


def token_count(cleaned: Column, tokens: Column | None = None) -> Column:
    """Tokens of cleaned text, split here unless given; 0 for NULL or ''."""
    tokens = space_tokens(cleaned) if tokens is None else tokens
    return F.when(F.coalesce(cleaned, F.lit("")) == "", F.lit(0)).otherwise(F.size(tokens)).cast("int")


def distinct_hits(tokens: Column, words: list[str]) -> Column:
    """How many distinct tokens are in `words`."""
    return F.coalesce(F.size(F.array_intersect(tokens, F.array(*[F.lit(w) for w in words]))), F.lit(0)).cast("int")


def wordlist_counts(tokens: Column, positive=POSITIVE_WORDS, negative=NEGATIVE_WORDS) -> dict[str, Column]:
    """How many distinct positive and negative words are among the tokens of a cleaned text."""
    return {"pos": distinct_hits(tokens, positive), "neg": distinct_hits(tokens, negative)}


def wordlist_columns(text: Column, positive=POSITIVE_WORDS, negative=NEGATIVE_WORDS, cleaned: Column | None = None,
                     words: Column | None = None, counts: dict[str, Column] | None = None) -> dict[str, Column]:
    """Word counts and word-list sentiment from the 'words' cleaning of `text`.

    `cleaned`, its number of `words` and its `wordlist_counts` are taken from
    there where they exist already.
    """
    cleaned = clean_words(text) if cleaned is None else cleaned
    wc = token_count(cleaned) if words is None else words
    chars = F.length(cleaned).cast("int")
    pos, neg = (counts or wordlist_counts(space_tokens(cleaned), positive, negative)).values()
    return {
        "cleaned_text": cleaned,
        "word_count": wc,
        "char_count": chars,
        "avg_word_len": F.when(wc == 0, F.lit(0.0)).otherwise(safe_div(chars, wc)),
        "is_long_review": F.when(wc >= 100, 1).otherwise(0).cast("int"),
        "sent_pos": F.when(wc == 0, F.lit(0)).otherwise(pos).cast("int"),
        "sent_neg": F.when(wc == 0, F.lit(0)).otherwise(neg).cast("int"),
        "sent_score": F.when(wc == 0, F.lit(0.0)).otherwise(safe_div(pos - neg, wc)),
    }


def text_shape_columns(text: Column) -> dict[str, Column]:
    """Length, words, sentences and punctuation counts from the 'punct' cleaning."""
    c = clean_punct(text)
    has_text = (c != "")
    length = F.length(c).cast("int")
    words = F.when(has_text, F.size(F.split(c, " "))).otherwise(0).cast("int")
    raw = F.coalesce(text, F.lit(""))
    raw_len = F.length(raw)
    return {
        "has_text": F.when(has_text, 1).otherwise(0).cast("int"),
        "text_length": length,
        "word_count": words,
        "sentence_count": F.regexp_count(c, F.lit(r"[.!?]+")).cast("int"),
        "avg_word_length": F.when(words == 0, F.lit(0.0)).otherwise(safe_div(length, words)),
        "exclamation_count": F.when(has_text, F.regexp_count(raw, F.lit("!"))).otherwise(0).cast("int"),
        "question_count": F.when(has_text, F.regexp_count(raw, F.lit(r"\?"))).otherwise(0).cast("int"),
        "uppercase_ratio": F.when(raw_len == 0, F.lit(0.0)).otherwise(
            safe_div(F.regexp_count(raw, F.lit(r"\p{Lu}")), raw_len)),
    }


def word_tokens(text: Column, min_len: int = 2) -> Column:
    """'ascii' cleaning split on runs of non-word characters, short pieces dropped."""
    pieces = F.split(clean_ascii(text), r"[^A-Za-z0-9_]+")
    return F.filter(pieces, lambda t: F.length(t) >= min_len)
