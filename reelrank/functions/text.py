"""Column functions for text: tokens, stop words and normal forms.

Everything here but Unicode NFC composition is a built-in Spark expression
and runs inside whole-stage code generation. Spark has no NFC function, so
the normal form is an Arrow-batched pandas UDF; it is applied only to the one
column that needs it, after filters and projections have narrowed the rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# A token is a maximal run of two or more Unicode letters, Unicode digits or
# underscores. Java's \w is ASCII-only, so the classes are spelled out; any
# other character, combining marks included, ends a token.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Spark's default English stop words (pyspark.ml.feature.StopWordsRemover,
# loadDefaultStopWords("english")), 181 words in the engine's own order.
ENGLISH_STOP_WORDS = tuple("""
i me my myself we our ours ourselves you your yours yourself yourselves he him
his himself she her hers herself it its itself they them their theirs
themselves what which who whom this that these those am is are was were be been
being have has had having do does did doing a an the and but if or because as
until while of at by for with about against between into through during before
after above below to from up down in out on off over under again further then
once here there when where why how all any both each few more most other some
such no nor not only own same so than too very s t can will just don should now
i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm
you're he's she's it's we're they're i've we've you've they've isn't aren't
wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't
shouldn't mustn't can't couldn't cannot could here's how's let's ought that's
there's what's when's where's who's why's would
""".split())


def tokenize(text: Column) -> Column:
    """Lower-case ``text`` and return its tokens, repeats kept, in order."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def remove_stop_words(tokens: Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words from a token array; repeats of other tokens stay.

    (``array_except`` would also collapse repeats, which changes term counts.)
    """
    words = list(stop_words)
    return F.filter(tokens, lambda t: ~t.isin(words))


def terms(text: Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Tokens of ``text`` without stop words: the terms TF-IDF counts."""
    return remove_stop_words(tokenize(text), stop_words)


@pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC composition (composed and decomposed accents compare equal)."""
    return text.str.normalize("NFC")


def squeeze_spaces(text: Column) -> Column:
    """Replace every run of Unicode white space by one space, then trim."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def normal_form(text: Column) -> Column:
    """NFC, lower-cased, trimmed, inner white space collapsed; empty as null."""
    out = squeeze_spaces(F.lower(nfc(text)))
    return F.when(out != "", out)
