"""Operators over documents on rows made up for the tests, against plain Python versions."""
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from tickforge.llm import decontamination, line_quality, near_duplicates, repeated_text
from tickforge.llm.components import components

SCHEMA = "doc_id long, text string, n_words string"  # a column that clashes with a result


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(words))


BASE = prose(1, 150)
TEXTS = [None, "", " \n ", "one two", "One TWO", BASE, BASE, BASE.replace(" ", "  "), BASE + " " + prose(2, 8),
         prose(3), "ab " * 3000, prose(4, 200) + BASE[:450], "é" * 900]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [1000, 3])
def test_near_duplicates_match_all_pairs(spark, block):
    texts = TEXTS + [BASE + " " + prose(50 + i, 3 * i) for i in range(14)]
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    rows = near_duplicates.near_duplicates(frame(spark, texts), block_sets=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_one_document_of_each_class_stays(spark):
    a, b, c = prose(31), prose(32), prose(33)
    rows = [(None, a), (None, a), (3, b), (3, b), (5, b), (5, c), (7, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, left), key=str) == sorted([(None, a), (3, b), (5, c), (7, None), (None, "")], key=str)


def test_components_over_several_tasks(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    found = components(spark.createDataFrame(edges, "a long, b long"), task_edges=10).collect()
    assert {r.node: r.root for r in found} == dict.fromkeys(range(41), 0) | dict.fromkeys((90, 95, 100), 90)


def test_suffix_order():
    rng = random.Random(0)
    for letters in (b"ab", bytes(range(0, 250, 9))):
        text = bytes(rng.choices(letters, k=700)) * 2
        assert repeated_text.suffix_order(text, len(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_copies_are_not_sorted_again_at_every_step(monkeypatch):
    """Sorting long copies costs little more than sorting their first bytes."""
    passage = prose(35, 400).encode()
    text = b"1".join([passage] * 8)
    sizes, sort = [], np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys: sizes.append(len(keys[0])) or sort(keys))
    found = repeated_text.repeated_starts(text, np.arange(len(text) - 399))
    assert len(found) == len(text) - 399
    assert sum(sizes) < 3 * len(text)


@pytest.mark.parametrize("most", [2000, 1])
def test_repeated_passages_match_all_windows(spark, most):
    data = [(t or "").encode() for t in TEXTS]
    windows = [[d[i:i + 400] for i in range(len(d) - 399)] for d in data]
    counts = {}
    for w in (w for ws in windows for w in ws):
        counts[w] = counts.get(w, 0) + 1
    wanted = {}
    for i, (d, ws) in enumerate(zip(data, windows, strict=True)):
        gone = np.zeros(len(d) + 1, bool)
        for at, w in enumerate(ws):
            if counts[w] > 1:
                gone[at:at + 400] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        wanted[i] = (len(d), int(gone.sum()), runs, bytes(b for b, g in zip(d, gone) if not g))
    rows = repeated_text.remove_repeated(frame(spark, TEXTS), block_stretches=most).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == wanted


def test_cut_passages_leave_whole_characters(spark):
    # made-up texts: the passage starts and ends inside characters that share a byte, and a source has U+FFFD
    passage = prose(34, 90)
    texts = [f"one é{passage}é 1", f"two ĩ{passage}è 2", "a � b"]
    docs = frame(spark, texts)
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert [left[i] for i in sorted(left)] == ["one  1", "two  2", "a � b"]


def test_decontamination_finds_windows_in_blocks(spark):
    item, short = prose(9, 20), "three short words"
    texts = [None, "", prose(10) + " " + item.upper() + ". " + prose(11, 5), "x " + short, prose(12)]
    items = spark.createDataFrame([(1, item), (10, item), (2, short), (2, short), (3, None), (4, "")],
                                  "item_id long, text string")
    for size in (4 << 20, 50, 40):  # one block, and more blocks than run at once
        assert decontamination.item_blocks(items, size)[0] > decontamination.PASSES or size > 50
        rows = decontamination.find_contamination(frame(spark, texts), items, block_bytes=size).orderBy("doc_id").collect()
        assert [(r.n_words, len(r.hits), r["items"], r.contaminated) for r in rows] == [
            (0, 0, [], False), (0, 0, [], False), (85, 20, ["1", "10"], True), (4, 3, ["2"], True), (60, 0, [], False)]
    clean = decontamination.find_contamination(frame(spark, texts), items.limit(0))
    assert clean.where("contaminated or size(hits) > 0").count() == 0


def test_line_rules(spark):
    good = "This line has some plain words and ends well.\n" + prose(20, 40) + "."
    texts = [None, "", good, good + "\nHome | News | About | Contact", "a b c d e f g h " * 10,
             "\n".join(f"Home{i} | News | Help | More" for i in range(9))]
    rows = [r.line_quality for r in line_quality.clean_lines(frame(spark, texts)).orderBy("doc_id").collect()]
    assert [r.kept for r in rows] == [False, False, True, True, False, False]
    assert [r.base_failed for r in rows] == [True, True, False, False, True, False]
    assert rows[3].text == good
    assert rows[4].n_repeat_words == 80
    assert line_quality.clean_lines(frame(spark, texts)).columns == ["doc_id", "text", "n_words", "line_quality"]


@pytest.mark.parametrize("mark", "|<>»›•·")
def test_menu_lines_with_any_separator(spark, mark):
    good = prose(21, 40) + "."
    menu = f" {mark} ".join(["Home", "Shop", "Shoes", "Sale"])
    texts = [f"{good}\n{menu}", "\n".join(menu.replace("Shop", f"Shop{i}") for i in range(9))]
    rows = [r.line_quality for r in line_quality.clean_lines(frame(spark, texts)).orderBy("doc_id").collect()]
    assert [(r.kept, r.text) for r in rows] == [(True, good), (False, "")]


def test_notices_but_not_sentences_with_their_words(spark):
    good = prose(22, 40) + "."
    notices = ["© 2020 Example. All rights reserved.", "We use cookies, see our privacy policy.", "Log in", "ALLE RECHTE VORBEHALTEN",
               "Tous droits réservés.", "Copyright 2020, see the terms of use", "Mentions légales", "Licensed under CC BY 4.0."]
    plain = ["A man sat on a log in the river and ate all his bread.", "Bake the cookies, then let each cookie cool for an hour.",
             "The court found that copyright ends seventy years later.", "They catalog in spring whatever the winter has left behind."]
    texts = [f"{good}\n{line}" for line in notices + plain] + plain
    rows = [r.line_quality.text for r in line_quality.clean_lines(frame(spark, texts)).orderBy("doc_id").collect()]
    assert rows == [good] * len(notices) + [f"{good}\n{line}" for line in plain] + plain


def test_empty_tables(spark):
    none = frame(spark, [])
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_text.remove_repeated(none).count() == 0
    assert line_quality.clean_lines(none).count() == 0
