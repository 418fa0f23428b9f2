"""Spelling variants: words that differ by one letter, grouped under the much more frequent form.

Permuterm rotations find the pairs. Each word gets a terminator and is turned to every starting
letter, so that any one letter can stand last. Without that letter, the rotations of two words
with one replaced letter are equal, and so are those of a word and a whole rotation of the word
that lacks the letter. Sorting the rotations puts these neighbours side by side; one pass over
each group of equal beginnings tells every word how many it has there and which is the most
frequent. A group holds one word per letter of the alphabet at most, however frequent the words
are, so no group grows with the data and no list of pairs is built.

Defined cases: null texts have no words, and null words are left out; repeated rows count again;
tables without words give no rows. Only the id and text columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.session import work_table

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
END = "\0"  # the terminator; it can't be a letter


def text_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, word``: every run of Latin letters, with A to Z in lower case."""
    lower = F.translate(F.col(text_col), UPPER, LOWER)
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), 0)).alias("word"))


def count_words(words: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n``: the words that are long and frequent enough to have variants."""
    return words.filter(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")) \
        .filter(F.col("n") >= min_count)


def _rotations(counts: DataFrame) -> DataFrame:
    """Each rotation twice: whole, and (``gap``) without its last letter.

    ``first`` marks the first letter of a run of equal ones. Dropping any letter of the run gives
    the same shorter word, which must be counted once.
    """
    at = F.col("at")
    letter = lambda place: F.substring("word", place, F.lit(1))
    rest = F.concat(F.substring("word", at + 1, F.length("word")), F.lit(END))
    turned = counts.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    row = lambda beginning, gap, first: F.struct(beginning.alias("beginning"), gap.alias("gap"), first.alias("first"))
    whole = row(F.concat(rest, F.substring("word", F.lit(1), at)), F.lit(False), F.lit(False))
    gap = row(F.concat(rest, F.substring("word", F.lit(1), at - 1)), F.lit(True), (at == 1) | (letter(at) != letter(at - 1)))
    return turned.select("word", "n", F.inline(F.when(at == 0, F.array(whole)).otherwise(F.array(whole, gap))))


def _most_frequent(near: Column) -> Column:
    return F.array_min(F.transform(near, lambda w: F.struct((-w["n"]).alias("less"), w["word"].alias("word"))))


def near_words(counts: DataFrame) -> DataFrame:
    """``word, n, n_near, best``: near words of each word, and the most frequent as ``less`` (minus its n) and ``word``."""
    group = F.collect_list(F.struct("word", "n", "gap", "first")).over(Window.partitionBy("beginning"))
    groups = _rotations(counts).withColumn("group", group).filter(F.size("group") > 1)
    replaced = lambda w: F.col("gap") & w["gap"] & (w["word"] != F.col("word"))
    resized = lambda w: (F.col("first") & ~w["gap"]) | (~F.col("gap") & w["first"])
    found = groups.select("word", "n", F.filter("group", lambda w: replaced(w) | resized(w)).alias("near")) \
        .select("word", "n", F.size("near").cast("long").alias("n_near"), _most_frequent(F.col("near")).alias("best"))
    alone = counts.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast(found.schema["best"].dataType).alias("best"))
    return found.unionByName(alone).groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms lead in the end. Each round doubles the steps taken."""
    links = work_table(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = work_table(links.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        links = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return links


def spelling_variants(counts: DataFrame, times: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``word, n``, which names a word once.

    ``form`` is the most frequent near word if it's at least ``times`` as frequent, the first in
    code-point order of equal ones. ``root`` is the last form on the way from form to form.
    """
    near = work_table(near_words(counts), "near-words")
    form_n = -F.col("best.less")
    is_form = form_n >= times * F.col("n")
    variants = near.select("word", F.when(is_form, F.col("best.word")).alias("form"), "n", "n_near",
                           F.when(is_form, form_n).alias("form_n"))
    roots = _roots(variants.filter(F.col("form").isNotNull()))
    return variants.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
