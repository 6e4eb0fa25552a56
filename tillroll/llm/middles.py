"""Fill-in-the-middle examples: texts whose middle moves to the end, for a model to learn to fill gaps.

A text is a number of lines. A keyed hash of its id draws two borders between them. One match of a
pattern made for the row takes as many lines as prefix and middle have, and the rest is the suffix;
the replacement puts the three parts in their new order, each behind its mark. The groups that
count lines are possessive: they never give back a line, so a match takes one pass and no stack,
however many lines there are.

Two orders are in use: prefix, suffix, middle (``psm``) and suffix, prefix, middle (``spm``). A text
stays as it is (``plain``) if it is empty or holds one of the marks, and in a given share of cases.

Null texts count as empty. Rows with equal ids get the same draws; a null id draws like empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARK = f"{PREFIX}|{SUFFIX}|{MIDDLE}"
_LINE = r"(?:[^\n]*+\n|[^\n]++)"
_ORDERS = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}


def _draws(key: Column, seed: int) -> list[Column]:
    """Four numbers from 0 to 2^32 - 1 that a key and the seed decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]


def transform(texts: DataFrame, id_col: str, text_col: str, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """One row per text: ``id_col``, ``n`` (lines), ``form`` (plain, psm or spm), ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``.

    ``rate`` percent of the texts are transformed, ``suffix_first`` percent of these to ``spm``."""
    first, second, chosen, order = _draws(F.col("id"), seed)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    drawn = texts.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("n", F.regexp_count("text", F.lit(_LINE)).cast("long"))
    plain = (F.col("n") == 0) | F.col("text").rlike(_MARK) | (chosen % 100 >= rate)
    drawn = drawn.select(
        "id", "text", "n",
        F.when(plain, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm").alias("form"),
        F.least(first % (F.col("n") + 1), second % (F.col("n") + 1)).alias("a"),
        F.greatest(first % (F.col("n") + 1), second % (F.col("n") + 1)).alias("b"),
    )
    pattern = F.format_string(rf"(?s)\A({_LINE}{{%d}}+)({_LINE}{{%d}}+)(.*+)", "a", F.col("b") - F.col("a"))
    replacement = F.when(F.col("form") == "psm", _ORDERS["psm"]).otherwise(_ORDERS["spm"])
    moved = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, replacement))
    prefix, middle, _ = parts(F.col("output"), F.col("form"))
    return drawn.withColumn("output", moved).select(
        F.col("id").alias(id_col), "n", "form",
        F.length(prefix).cast("long").alias("prefix_chars"), F.length(middle).cast("long").alias("middle_chars"), "output",
    )


def parts(output: Column, form: Column) -> tuple[Column, Column, Column]:
    """Prefix, middle and suffix of a transformed text; null if it is plain."""
    cut = F.when(form != "plain", F.split(output, _MARK))
    in_order = form == "psm"
    return F.when(in_order, F.get(cut, F.lit(1))).otherwise(F.get(cut, F.lit(2))), F.get(cut, F.lit(3)), F.when(in_order, F.get(cut, F.lit(2))).otherwise(F.get(cut, F.lit(1)))


def restored(output: Column, form: Column) -> Column:
    """The text that ``transform`` was given, from its output and form."""
    return F.when(form == "plain", output).otherwise(F.concat(*[parts(output, form)[n] for n in (0, 1, 2)]))
