"""Each operator applied to a whole folder of tables, with its production settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import (
    chat_format, decontaminate, exact_dedup, license_scan, line_dedup, near_dup, packing, pii, quality, secret_scan,
    spelling, token_files)
from fleetpulse.session import new_run_dir, work_table


GOOD = 2  # the grade of a good text; 1 is poor and 0 toxic


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def _base_and_all(spans: Column, more: Column) -> list[Column]:
    return [F.sha2(secret_scan.span_text(spans), 256).alias("base_sha256"), secret_scan.span_text(more).alias("spans")]


def _counts(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return [count(kind).alias(f"n_{kind}") for kind in kinds]


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document: counts by pattern, and all spans."""
    found = secret_scan.scan_secrets(_documents(spark, tables))
    kinds = tuple(kind for kind, *_ in secret_scan.PATTERN_KINDS)
    return found.select("doc_id", *_counts(F.col("spans"), kinds),
                        *_base_and_all(F.col("spans"), F.array_sort(F.concat("spans", "extra"))))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds, and all spans."""
    found = pii.scan_personal_data(_documents(spark, tables))
    base = F.filter("spans", lambda s: s["rank"] < len(pii.BASE_KINDS))
    return found.select("doc_id", *_counts(F.col("spans"), pii.BASE_KINDS), *_base_and_all(base, F.col("spans")))


def exact_duplicates(spark: SparkSession, tables: str, batches: int = 2) -> DataFrame:
    """The row that stays for every document. They come to a new digest index in batches, as a growing corpus does."""
    digests = work_table(exact_dedup.text_digests(_documents(spark, tables)), "digests")
    table = f"text_digests_{uuid.uuid4().hex[:12]}"
    for batch in range(batches):
        exact_dedup.append_batch(spark, digests.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch), table)
    resolved = exact_dedup.resolve(spark, digests, table)
    spark.sql(f"DROP TABLE {table}")  # what it held is in a work table by now
    return resolved.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicate_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return near_dup.near_duplicates(_documents(spark, tables))


def ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Graded ratings: 0 toxic, 1 poor, 2 good; none where a label is missing."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
                         .when((F.col("quality") == 1) & (F.col("toxic") == 0), GOOD).alias("grade"))


def quality_grades(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's expected grade, its chance of being good, and whether it is kept."""
    docs = _documents(spark, tables)
    model = quality.fit(docs, ratings(spark, tables))
    graded = docs.select("doc_id", quality.grade_text(model, GOOD, F.col("text")).alias("g"))
    return graded.select("doc_id", "g.expected_grade", "g.tail_probability",
                         quality.is_kept(F.col("g.tail_probability")).alias("kept"))


def token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Write every document's token ids in document order, and read positions and checksums back from the files."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(_documents(spark, tables), path, definition)
    return token_files.read_token_files(spark, path, definition, ids=False)


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every line that repeats an earlier one, up to one edited word, with that earlier line."""
    return line_dedup.repeated_lines(_documents(spark, tables))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return decontaminate.find_items(_documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack(_documents(spark, tables))


def chats(turns: DataFrame) -> DataFrame:
    """Formatted conversations, read back from their text: turns, learnt text and lengths."""
    formatted = chat_format.format_chats(turns).select(
        "conv_id", "valid", chat_format.formatted_text(F.col("segments")).alias("formatted"),
        chat_format.loss_text(F.col("segments")).alias("learnt"))
    read = formatted.withColumn("turns", chat_format.read_turns(F.col("formatted")))
    turn_text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turn_text, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")


def spellings(words: DataFrame) -> DataFrame:
    """Long words that occur twice or more, with their near words and the form each is a variant of."""
    return spelling.spelling_variants(work_table(spelling.count_words(words), "word-counts"))


def licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and texts in every document: how many, where, their labels and the best match of a text."""
    found = license_scan.scan_licenses(_documents(spark, tables))
    words = F.transform("phrases", lambda p: p["word"])
    labels = lambda finds: F.transform(finds, lambda f: f["label"])
    joined = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        joined(labels("phrases")).alias("base_labels"), joined(F.concat(labels("phrases"), labels("blocks"))).alias("labels"),
        F.coalesce(F.array_max(F.transform("blocks", lambda b: b["share"])), F.lit(0.0)).alias("score"))
