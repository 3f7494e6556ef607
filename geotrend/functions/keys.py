"""Normalised hashtag keys.

A key is the tag's first 16 code points, decomposed (NFKD), with every
non-ASCII character removed, then lower-cased.  Truncation comes before
decomposition, so a ligature can make a key longer than 16; letters with no
decomposition (such as ß or Ł) and non-Latin scripts are dropped.  A tag is
valid when its key has at least :data:`MIN_KEY_LENGTH` characters.

Plain ASCII tags (nearly all of them) are keyed on the JVM with ``lower`` of
the prefix, since NFKD leaves ASCII unchanged.  Only rows holding a
non-ASCII tag send values through Python.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_PREFIX = 16
MIN_KEY_LENGTH = 3


def _folders():
    """Build the two UDFs as closures so they ship by value to executors.

    Executors then need nothing of this package installed: only the
    standard library and pandas are used inside.
    """
    prefix = KEY_PREFIX

    def fold(tag):
        import unicodedata
        if tag is None:
            return None
        return unicodedata.normalize("NFKD", tag[:prefix]).encode("ascii", "ignore").decode("ascii").lower()

    @F.pandas_udf(T.StringType())
    def fold_tags(tags: pd.Series) -> pd.Series:
        keys = {t: fold(t) for t in tags.dropna().unique()}
        return pd.Series([None if t is None else keys.get(t) for t in tags], index=tags.index, dtype=object)

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def fold_tag_lists(lists: pd.Series) -> pd.Series:
        cache = {}

        def fold_list(values):
            if values is None:
                return None
            out = []
            for t in values:
                if t is None:
                    out.append(None)
                    continue
                k = cache.get(t)
                if k is None:
                    k = cache[t] = fold(t)
                out.append(k)
            return out

        return pd.Series([fold_list(v) for v in lists], index=lists.index, dtype=object)

    # Marked nondeterministic (the keys are not) so the optimizer never copies
    # the call into a pushed-down filter: each row is keyed once.
    return fold, fold_tags.asNondeterministic(), fold_tag_lists.asNondeterministic()


fold_tag, _fold_tags, _fold_tag_lists = _folders()


def _is_ascii(c: Column) -> Column:
    return F.octet_length(c) == F.length(c)


def _ascii_key(c: Column) -> Column:
    return F.lower(F.substring(c, 1, KEY_PREFIX))


def hashtag_key(tag: Column) -> Column:
    """Key of a single tag column (null stays null)."""
    plain = tag.isNull() | _is_ascii(tag)
    return F.when(plain, _ascii_key(tag)).otherwise(_fold_tags(F.when(~plain, tag)))


def hashtag_keys(tags: Column) -> Column:
    """Keys of an array of tags, element by element, in the same order."""
    plain = F.forall(tags, lambda t: t.isNull() | _is_ascii(t))
    return F.when(plain, F.transform(tags, _ascii_key)).otherwise(
        _fold_tag_lists(F.when(~plain, tags)))


def is_valid_key(key: Column) -> Column:
    return F.coalesce(F.length(key) >= MIN_KEY_LENGTH, F.lit(False))
