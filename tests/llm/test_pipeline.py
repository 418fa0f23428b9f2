"""The corpus pipeline on small tables with planted cases, odd rows and clashing column names."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

import corpus_pipeline
from fleetpulse.llm import exact_dedup, pii, secret_scan
from fleetpulse.session import work_table

# Extra columns named like those the stages use for their own work.
CLASHING = ("row", "gone", "gone_id", "kept", "g", "rep", "label", "hash", "line", "first", "part", "block",
            "class_id", "item_id", "grade", "slots", "digest", "spans", "key", "size", "n", "links")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHING)


def write_tables(spark, folder, texts, toxic, items):
    rows = [(i, text, None, "web" if i and i % 3 else None, None, *([None] * len(CLASHING))) for i, text in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, None if i % 50 == 7 else int(i not in toxic), int(i in toxic)) for i, _ in texts if i and i < 500],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def stages(spark, folder):
    """The ids that each stage keeps, and all the texts that reach the last one."""
    docs, ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.columns
        docs = work_table(stage(spark, docs, folder), "stage")
        assert docs.columns == before
        ids[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    return ids, {r.doc_id: r.text for r in docs.collect()}


def test_each_stage_takes_its_cases_and_leaves_clean_documents(spark, tmp_path):
    rnd = random.Random(2)
    words = [f"word{i}" for i in range(300)]
    prose = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    toxic = set(range(0, 500, 4))
    # The insults are made up for the test.
    texts = {i: prose(60) + (" you vile grumbo, you awful snarfle" * 3 if i in toxic else "") for i in range(1, 600)}
    toxic_new = set(range(502, 600, 4))
    for i in toxic_new:
        texts[i] += " you vile grumbo, you awful snarfle" * 3
    clean = sorted(set(texts) - toxic - toxic_new)
    copy, shared_a, shared_b, leak = clean[-1], clean[-2], clean[-3], clean[-4]
    texts[copy] = texts[clean[0]] + " end"
    passage = prose(55)
    texts[shared_b] += "\n" + passage
    texts[shared_a] += "\n" + passage
    item = prose(30)
    texts[leak] += " " + item
    rows = [*texts.items(), (900, None), (901, ""), (902, "  \n"), (None, prose(50)), (1, texts[1])]
    folder = write_tables(spark, tmp_path / "t", rows, toxic, [(1, item), (2, None), (3, "")])

    ids, left = stages(spark, folder)
    graded = ids["quality classifier"]
    assert not graded & toxic_new and len(graded & toxic) <= 2
    assert len(set(clean) - graded) <= 2
    assert {copy, shared_a, shared_b, leak} <= graded
    assert passage in left[min(shared_a, shared_b)] and passage not in left[max(shared_a, shared_b)]
    assert graded - ids["n-gram Jaccard join"] - {900, 901, 902} == {copy}
    assert ids["n-gram Jaccard join"] - ids["benchmark decontamination"] == {leak}
    pieces = corpus_pipeline.run(spark, folder).selectExpr("inline(pieces)").orderBy("row", "start").collect()
    texts = defaultdict(str)
    for piece in pieces:
        texts[piece.row, piece.doc_id] += piece.text
    assert sorted((str(i), text) for (_, i), text in texts.items()) == sorted((str(i), text) for i, text in left.items() if text)


@pytest.mark.parametrize("texts", [[], [(1, None), (2, ""), (None, None)]])
def test_tables_without_text(spark, tmp_path, texts):
    folder = write_tables(spark, tmp_path / "t", texts, set(), [])
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_scans_and_digests_ignore_clashing_columns(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "t", [(1, "mail a@b.org"), (2, None), (None, "x")], set(), [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for operator in (secret_scan.scan_secrets, pii.scan_personal_data, exact_dedup.text_digests):
        assert len(operator(docs).collect()) == 3
        assert operator(docs.limit(0)).count() == 0
