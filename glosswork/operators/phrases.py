"""Turn texts into sequences of signs.

A sign may stand for several words. Each text is read from the left, and the
longest run of words that is a sign is taken each time.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from glosswork.functions.text import fold_lower


def folded_words(text: Column) -> Column:
    """The text's runs of letters and digits, without accents and in small letters."""
    return F.array_remove(F.split(fold_lower(text), r"[^\p{L}\p{N}]+"), "")


def sign_phrases(videos: DataFrame) -> DataFrame:
    """Videos of each sign: ``words`` (joined by blanks), ``n`` of them, ``videos`` in byte order."""
    return (videos.select(folded_words(F.col("gloss")).alias("_w"), "video").where(F.size("_w") > 0)
            .groupBy(F.array_join("_w", " ").alias("words"), F.size("_w").alias("n"))
            .agg(F.sort_array(F.collect_set("video")).alias("videos")))


@F.pandas_udf(ArrayType(IntegerType()))
def piece_numbers(lengths: pd.Series) -> pd.Series:
    """Number of the piece that starts at each word, -1 inside a piece; takes the longest piece from each word."""
    def number(longest):
        out, at, piece = [-1] * len(longest), 0, 0
        while at < len(longest):
            out[at] = piece
            at, piece = at + longest[at], piece + 1
        return out
    return lengths.map(number)


def sign_playlist(texts: DataFrame, signs: DataFrame) -> DataFrame:
    """Pieces of each different ``text``: ``text``, ``pos``, ``words`` and ``videos``.

    A word that begins no sign is a piece without videos. A text without words has no
    piece. Only runs as long as some sign are looked up, so the different lengths
    of signs, a few numbers, go to the driver.
    """
    lengths = {1, *(r.n for r in signs.select("n").distinct().collect())}
    words = texts.where(F.col("text").isNotNull()).distinct().select("text", folded_words(F.col("text")).alias("_w"))
    runs = (words.select("text", "_w", F.explode(F.array(*map(F.lit, sorted(lengths)))).alias("n"))
            .where(F.size("_w") >= F.col("n"))
            .select("text", "_w", "n", F.explode(F.sequence(F.lit(0), F.size("_w") - F.col("n"))).alias("at"))
            .select("text", "at", "n", F.array_join(F.slice("_w", F.col("at") + 1, F.col("n")), " ").alias("words")))
    known = runs.join(signs.select("words", F.lit(True).alias("_sign")), "words", "left")
    longest = (known.where((F.col("n") == 1) | F.col("_sign")).groupBy("text", "at")
               .agg(F.max(F.struct("n", "words")).alias("_best")))
    whole = longest.groupBy("text").agg(F.sort_array(F.collect_list(F.struct("at", "_best"))).alias("_list"))
    pieces = (whole.select("text", F.explode(F.arrays_zip(F.col("_list._best.words").alias("words"),
                                                          piece_numbers("_list._best.n").alias("pos"))).alias("_p"))
              .select("text", "_p.pos", "_p.words").where("pos >= 0"))
    none = F.array().cast("array<string>")
    return (pieces.join(signs.select("words", "videos"), "words", "left")
            .select("text", "pos", "words", F.coalesce("videos", none).alias("videos")))
