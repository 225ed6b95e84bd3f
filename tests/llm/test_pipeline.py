"""Stages of the corpus pipeline on documents made up for the tests, with columns named like the stages' own results."""
import os
import random

import pytest

import corpus_pipeline as P

SCHEMA = "doc_id long, n_words string, kept string, text string, _row string, items string, n_chars long, line_quality int"


def prose(seed, words=70):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(words)) + "."


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, "w", "k", t, "r", "i", None if t is None else len(t), 7) for i, t in zip(ids, texts)], SCHEMA)


def result(done):
    """Texts by id; every other column must be as it was."""
    assert done.schema.simpleString() == "struct<" + SCHEMA.replace(", ", ",").replace(" ", ":").replace("long", "bigint") + ">"
    rows = done.collect()
    assert all((r.n_words, r.kept, r._row, r["items"], r.line_quality) == ("w", "k", "r", "i", 7) for r in rows)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)
    return {r.doc_id: r.text for r in rows}


def test_quality_rules(spark):
    good = prose(1)
    texts = [good, None, "", " \n", "too short", good + "\nHome | News | About | Contact", "a b c d e f g h " * 30]
    assert result(P.apply_quality_rules(spark, documents(spark, texts), "")) == {0: good, 5: good}


def test_near_duplicates(spark):
    text, other = prose(2), prose(3)
    texts = [text, other, text + " more", None, "", text]
    left = result(P.drop_near_duplicates(spark, documents(spark, texts, [5, 6, 4, 8, 9, None]), ""))
    assert left == {4: text + " more", 6: other, 8: None, 9: ""}


def test_repeated_passages(spark):
    passage = " ".join(["word" + chr(97 + i % 26) + chr(97 + i // 26) for i in range(51)])  # over 50 words, under 400 bytes
    assert P.PASSAGE_BYTES <= len(passage) < 400
    texts = [f"one {passage} 1", f"two {passage} 2", prose(4), None, passage[:200], passage[:200]]
    left = result(P.cut_repeated_passages(spark, documents(spark, texts), ""))
    assert left == {0: "one1", 1: "two2", 2: texts[2], 3: "", 4: texts[4], 5: texts[4]}


def test_contaminated_documents(spark, tmp_path):
    item = prose(5, 30)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [prose(6) + " " + item, prose(7), None, "", prose(8, 900) + " " + " ".join(item.split()[:13])]
    left = result(P.drop_contaminated(spark, documents(spark, texts), str(tmp_path)))
    assert left == {1: texts[1], 2: None, 3: "", 4: texts[4]}  # the last has less than a twentieth in common


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_all_stages(spark, tmp_path):
    text = prose(9)
    documents(spark, [text, text, None, "short"]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = P.run(spark, str(tmp_path)).collect()
    assert [r.doc_id for r in rows] == [0] and rows[0].n_tokens == len(rows[0].ids) > 70


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    for stage in (P.apply_quality_rules, P.drop_near_duplicates, P.cut_repeated_passages):
        assert stage(spark, none, "").count() == 0
