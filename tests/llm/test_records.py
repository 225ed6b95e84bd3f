"""Pages, chats, pieces and classifiers on rows made up for the tests."""
import os

import pytest

from tickforge.llm import chat_format, language, main_text, sentence_pieces, toxicity, web_archive
from tickforge.session import new_work_dir

PAGE = """<html><head><title>t</title></head><body><nav><a href=/>Home</a></nav><div class="ad">Buy, buy</div>
<article><h1>A &amp; B</h1><p>First,  long<br>paragraph<p>Short.</p><div class="comments"><p>Me too</p></div></article>
<footer>&copy;</footer><script>var x = "</p>";</script></body></html>"""


def test_main_text(spark):
    rows = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (2, None, None, None), (3, "v", "", ""), (4, "w", "<p>a < b", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = [(r.page_id, r.text) for r in main_text.extract_main_text(pages).orderBy("page_id").collect()]
    article = "A & B\n\nFirst, long paragraph\n\nShort."
    assert found == [(1, article), (1, article), (2, ""), (3, ""), (4, "a < b")]


@pytest.mark.parametrize("wrap", ['div class="content-sidebar-wrap"', 'div class="page has-sidebar"',
                                  'div id="no-comments"', 'form id="page"'])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_main_text_in_a_marked_wrapper(wrap, inner):
    text = "A first sentence, then a second one, and a third, all of them of some length."
    page = (f'<body><h1>Site</h1><{wrap}><{inner}><p>{text}</p><p>{text}</p></{inner}>'
            f'<div class="sidebar"><p>Other, text</p></div><nav><p>Menu</p></nav></{wrap.split()[0]}>'
            f'<div class="comments-area"><div class="comment"><p>Me too, and more</p></div></div></body>')
    assert main_text.main_text(page) == f"{text}\n\n{text}"


def test_main_text_without_long_comments():
    text = "A short article, with one paragraph."
    comment = '<div class="comment"><p>' + "A long comment, with many words, " * 9 + "</p></div>"
    assert main_text.main_text(f'<div><p>{text}</p></div><div id="comments">{comment * 5}</div>') == text


LONG = "A first sentence, then a second one, and a third, all of them of some length."
TEXT = f"<p>{LONG}</p><p>{LONG}</p><p>{LONG}</p>"
READ = "\n\n".join([LONG] * 3)


@pytest.mark.parametrize("page, text", [
    (f"<html><head><title>t</title><meta charset=utf-8><body>{TEXT}</body></html>", READ),
    (f"<head><title>t</title><script>var a;</script>{TEXT}", READ),
    (f"<title>t</title>{TEXT}", READ),
    ("<head><title>t</title>Plain text", "Plain text"),
    ("<head><title>t</title><b>Bold</b> text", "Bold text"),
    (f"<div><svg/>{TEXT}</div>", READ),
    (f"<div><svg><path d=m/><g/><a/></svg>{TEXT}</div>", READ),
    (f"<article>{'<div>' * 9}{TEXT}{'</div>' * 9}</article><article><p>A teaser</p></article>", READ),
    (f"<article>{''.join(f'<div><div><section><div><p>{LONG}</p></div></section></div></div>' for _ in range(3))}"
     "</article><article><p>A teaser</p></article>", READ),
    (f"<div><h1>Title</h1><div>{TEXT}</div></div>", f"Title\n\n{READ}"),
    (f"<div><h1>Title</h1><div><div>{TEXT}</div></div></div>", f"Title\n\n{READ}"),
    (f"<main><h1>Title</h1><article>{TEXT}</article></main>", f"Title\n\n{READ}"),
    (f"<h1>Site</h1><article><h2>Title</h2>{TEXT}</article>", f"Title\n\n{READ}"),
    (f"<div><section>{TEXT}</section><section><p>The end.</p></section></div>", f"{READ}\n\nThe end."),
    (f"<div><div>{TEXT}</div><div><a href=/>More</a> <a href=/>News</a></div></div>", READ),
])
def test_main_text_is_whole(page, text):
    assert main_text.main_text(page) == text


def test_archives_keep_a_payload_once(spark):
    same = "<p>é\r\n\r\nWARC/1.1\r\n</p>"
    rows = [(1, "u", same), (2, None, same), (5, "a\r\nb", same), (3, "v", None), (4, "w", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = new_work_dir(spark, "test-warc")
    web_archive.write_archives(pages, path)
    read = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in web_archive.read_archives(spark, path).collect()}
    size = len(same.encode())
    assert read == {1: ("revisit", 5, size), 2: ("revisit", 5, size), 5: ("response", None, size),
                    3: ("revisit", 4, 0), 4: ("response", None, 0)}


def test_archives_with_shared_and_missing_ids(spark):
    rows = [(1, "u", "<p>one</p>"), (1, "u", "<p>another</p>"), (1, "v", "<p>one</p>"), (None, "w", "<p>third</p>"),
            (None, None, "<p>one</p>"), (0, "x", "<p>one</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = new_work_dir(spark, "test-warc")
    web_archive.write_archives(pages, path)
    read = [(r.page_id, r.url, r.payload_bytes, r.record_type, r.refers_to)
            for r in web_archive.read_archives(spark, path).collect()]
    assert sorted(read, key=str) == sorted(
        ((i, u, len(h), "revisit" if i == 0 else "response", 1 if i == 0 else None) for i, u, h in rows), key=str)


def test_chats_read_back(spark):
    # texts that hold the template's own marks
    marks = "\\### user: </turn>\n\\\\e \\s ###"
    rows = [(1, 1, "assistant", marks), (1, 0, "user", marks), (2, 0, "assistant", None), (3, 0, "odd: role", "x\\"),
            (3, 1, None, "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    done = {r.conv_id: r for r in chat_format.format_conversations(turns).collect()}
    assert [done[i].valid_order for i in (1, 2, 3)] == [True, False, False]
    texts = spark.createDataFrame([(i, "".join(s.text for s in r.segments)) for i, r in done.items()], "id long, t string")
    back = {r.id: [tuple(t) for t in r.turns]
            for r in texts.select("id", chat_format.read_turns(texts.t).alias("turns")).collect()}
    assert back == {1: [("user", marks), ("assistant", marks)], 2: [("assistant", "")], 3: [("odd: role", "x\\"), ("", "y")]}
    assert [s.loss for s in done[1].segments] == [False] * 4 + [True, False]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_pieces_and_spans(spark):
    texts = ["Héllo  wörld 日本🙂\n x", "", None, " a", "a" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in sentence_pieces.encode_texts(docs, sentence_pieces.read_model()).collect():
        data = (texts[r.doc_id] or "").encode()
        assert r.decoded == data.decode() and r.ids[-1] == 2
        assert b"".join(data[a:b] for a, b in zip(r.starts, r.ends, strict=True)) == data


def test_character_map_matches_the_library():
    from sentencepiece import SentencePieceNormalizer
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    library = SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    for text in ("plain", "ｆｕｌｌ ①½ ﬁ", "  é  Å ㌔ ", ""):
        data, source = sentence_pieces.align(text.encode(), spec)
        assert data.decode() == library.normalize(text)
        assert len(source) == len(data) + 1


def test_language_families():
    rows = [(f"the {w} and the house with {w}", "en") for w in ("cat", "dog", "tree", "king")] * 5
    rows += [(f"der {w} und das haus mit {w}", "de") for w in ("hund", "baum", "tisch", "stein")] * 5
    rows += [(f"le {w} et la maison avec {w}", "fr") for w in ("chat", "chien", "roi", "livre")] * 5
    model = language.fit_languages(rows)
    assert [model.predict(t)[0] for t in ("the house", "das haus und der hund", "la maison et le roi", "12 !", "", "½ ² ①")] == [
        "en", "de", "fr", "und", "und", "und"]
    assert language.fit_languages([]).predict("text") == ("und", 0.0)


def test_toxicity_of_made_up_words():
    import random
    rng = random.Random(3)
    plain = lambda: ["".join(rng.choices(["ta", "ri", "mo", "ne", "ku"], k=3)) for _ in range(60)]
    rude = lambda: plain() + rng.choices(["zzblarg", "xxvomped", "qqfrink"], k=6)
    rows = [(" ".join(plain()), 0) for _ in range(150)] + [(" ".join(rude()), 1) for _ in range(100)]
    rng.shuffle(rows)
    model = toxicity.fit_toxicity(rows)
    tools = model.compressors()
    assert sum(toxicity.distance(" ".join(rude()), tools) >= model.threshold for _ in range(50)) >= 45
    assert sum(toxicity.distance(" ".join(plain()), tools) >= model.threshold for _ in range(50)) <= 3
    assert toxicity.distance("", tools) == 0


def test_toxicity_by_how_words_begin():
    # made-up syllables; toxic words share a start that ordinary words have in the middle, and endings vary
    import random
    rng = random.Random(5)
    syllables = ["ré", "eux", "ou", "tion", "è", "ment", "que", "ai", "elle", "pa", "vi", "tre"]
    word = lambda: "".join(rng.choices(syllables, k=3))
    plain = lambda: ["ou" + word() if (w := word()).startswith("réeux") else w for _ in range(150)]
    rude = lambda: plain() + ["réeux" + word() for _ in range(12)]
    rows = [(" ".join(plain()), 0) for _ in range(300)] + [(" ".join(rude()), 1) for _ in range(60)]
    rng.shuffle(rows)
    model = toxicity.fit_toxicity(rows)
    tools = model.compressors()
    assert sum(toxicity.distance(" ".join(rude()), tools) >= model.threshold for _ in range(50)) >= 45
    assert sum(toxicity.distance(" ".join(plain()), tools) >= model.threshold for _ in range(50)) <= 3


def test_toxicity_reads_text_without_spaces_to_its_end():
    # made-up toxic wording
    model = toxicity.ToxicityModel(b" tarimo nekuta rimone kutari ", b" tarimo nekuta rimone kutari zzblarg xxvomp ", 1.0)
    plain = "tarimonekuta" * 20
    tools = model.compressors()
    assert toxicity.distance(plain + "zzblargxxvomp", tools) > toxicity.distance(plain, tools) == 0
