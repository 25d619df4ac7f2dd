"""Page text, word languages, packing, and the stages in a row."""

import os
import random
import time

import numpy as np
import pytest

from lapforge.llm import packing, page_text, stages, word_language

# A page made up for this test.
PAGE = """<!DOCTYPE html><html><head><title>No</title><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice"><p>We use cookies, many, many.</p></div>
<div id="content"><div class="post"><h1>Title &amp; more</h1><p>First part, with commas, and a
good length so that it counts for something.<p>Second, <b>bold</b> part, also long enough to count.</div>
<div class="comments"><p>First! What a great, great, great article, I have to say, really.</p></div></div>
<footer>&copy; someone</footer></body></html>"""


def test_article_without_surroundings():
    assert page_text.main_text(PAGE) == (
        "Title & more\n\nFirst part, with commas, and a good length so that it counts for something."
        "\n\nSecond, bold part, also long enough to count."
    )


@pytest.mark.parametrize(("html", "text"), [(None, ""), ("", ""), ("plain", "plain"), ("<!-- x", ""), ("<p>a<p>b", "a\n\nb")])
def test_odd_pages(html, text):
    assert page_text.main_text(html) == text


LONG = "<p>" + "A long part, with commas, and words that tell a lot. " * 8 + "</p>"


# Pages made up for this test: what must stay, and what must go.
@pytest.mark.parametrize(
    "html",
    [
        f'<div class="content no-sidebar">{LONG}<p>STAYS</p></div><div class="sidebar"><p>GOES, away.</p></div>',
        f'<div class="page sidebar-left">{LONG}<p>STAYS</p></div><div class="sidebar"><p>GOES, away.</p></div>',
        f'<body class="single comments-closed"><div>{LONG}<p>STAYS</p></div><nav>GOES</nav></body>',
        f'<article class="comments-open">{LONG}<h2 id="related-work">STAYS</h2>{LONG}</article>',
        f'<div><section>{LONG * 9}</section><section id="related-work"><h2>STAYS</h2><p>Short.</p></section></div>',
        f'<div><div><div>{LONG * 9}</div></div><div>STAYS, as it is short.</div><div><a href="/">GOES.</a></div></div>',
        f'<div><p>STAYS</p>{LONG}</div><div id="comments"><ol><li class="comment">{LONG * 5}GOES</li></ol></div>',
    ],
)
def test_marker_words_and_short_sections_do_not_lose_the_article(html):
    text = page_text.main_text(html)
    assert "STAYS" in text and "A long part" in text and "GOES" not in text


# Made up for this test: what once leaked beside a short article.
@pytest.mark.parametrize(
    "beside",
    [
        f'<div class="comments">{LONG * 40}</div>',
        f'<div><div class="comment-list"><div class="comment">{LONG * 400}</div></div></div>',
        f'<div class="notice-with-icon">{LONG}</div>',
        "<button>Read more, now.</button>",
        '<label for="q">Search, please.</label>',
        "<fieldset><legend>Your data</legend><p>Name, address.</p></fieldset>",
    ],
)
@pytest.mark.parametrize("article", ["<article><p>STAYS, all of it.</p></article>{}", "<div><p>STAYS, all of it.</p>{}</div>"])
def test_nothing_else_survives_beside_a_short_article(article, beside):
    assert page_text.main_text(article.format(beside)) == "STAYS, all of it."


@pytest.mark.parametrize("nested", ["<div>", "<ul><li>", "<div><p>A sentence.</p>", "<div></p>", "<b><button>", '<div class="comment">'])
def test_deeply_nested_pages_take_seconds(nested):
    begun = time.monotonic()
    assert page_text.main_text(nested * 100_000 + "<p>The end.</p>").endswith("The end.")
    assert time.monotonic() - begun < 30


def sentences(draw, syllables, n):
    return " ".join("".join(draw.choices(syllables, k=2)) for _ in range(n))


def test_languages_of_unseen_and_mixed_texts():
    draw = random.Random(1)
    kinds = {"aa": ["the", "ing", "sh", "ou"], "bb": ["eux", "ère", "qu", "oi"]}
    texts = [(sentences(draw, s, 80), k) for k, s in kinds.items() for _ in range(30)]
    model = word_language.fit([t for t, _ in texts], [k for _, k in texts])
    new = [sentences(draw, kinds["aa"], 30), sentences(draw, kinds["bb"], 50), "", "123 !", sentences(draw, kinds["aa"], 10) + " " + sentences(draw, kinds["bb"], 30)]
    found, scores = word_language.label_texts(model, new)
    assert found == ["aa", "bb", "und", "und", "bb"] and scores[0] > 0.95
    assert scores[2] == 0 and 0.6 < scores[4] < 0.9


def test_marginals_equal_enumeration():
    draw = np.random.default_rng(2)
    scores, step = draw.normal(size=(4, 2)), draw.normal(size=(2, 2))
    found, _ = word_language.marginals(scores, step, np.array([3, 1]))
    weight = np.zeros((3, 2))
    for path in np.ndindex(2, 2, 2):
        w = np.exp(sum(scores[t, s] for t, s in enumerate(path)) + step[path[0], path[1]] + step[path[1], path[2]])
        for t, s in enumerate(path):
            weight[t, s] += w
    assert np.allclose(found[:3], weight / weight.sum(axis=1, keepdims=True))


ODD = ["", "  ", " a", "a ", "a   b  ", "x\n  y \n z\t w\n", "x \n\ny", "d'accord it's", "日本 語 🙂 é", "a\x85 b"]
# Texts made up for this test, with the vocabulary's marker of a text's end.
ODD += ["The end.<|endoftext|>Next one", "<|endoftext|>", "a  <|endoftext|><|endoftext|> b <|endoftext| >", "x <|endoftext|>\n"]


def test_ids_are_those_of_the_whole_text():
    from tokenizers import Tokenizer

    path = packing.ranks_file()
    whole = Tokenizer.from_file(os.path.join(os.path.dirname(path), "byte_bpe_50k.json"))
    encoder = packing.WordEncoder(path)
    for text in ODD * 2:
        ids = np.frombuffer(encoder.encode(text), dtype="<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids


def test_pieces_restore_every_document(spark):
    texts = [None, *ODD, "word. " * 3000, *(["same text here."] * 3)]
    pieces = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), packing.ranks_file()).collect()
    encoder = packing.WordEncoder(packing.ranks_file())
    end = np.array([packing.END_ID], dtype="<u4").tobytes()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        assert b"".join(bytes(p["ids"]) for p in own) == encoder.encode(text or "") + end
    lengths = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == lengths.get(p["sequence_id"], 0)
        lengths[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(lengths.values()) <= packing.SEQUENCE_TOKENS


def test_stages_keep_the_columns_and_clean_documents(spark):
    good = [" ".join(f"{c}{i}" for i in range(40)) for c in "abcdef"]
    rows = [(i, t, "en", "s", len(t), 1) for i, t in enumerate(good)]
    rows += [(6, good[0] + " end", "en", "s", 9, 1), (7, "poor", "en", None, 4, 1), (5, *rows[5][1:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size long")
    kept = stages.drop_poor_texts(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == 8
    kept = stages.drop_near_duplicates(spark, kept, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 3, 4, 5]
    kept = stages.redact_personal_data(spark, kept, "")
    assert kept.columns == docs.columns and {r["text"] for r in kept.collect()} == set(good)
    mixed = stages.mix_sources(spark, kept, "")
    assert mixed.columns == docs.columns and mixed.count() == 6
    assert stages.pack_sequences(spark, mixed, "").select("doc_id").distinct().count() == 6


def test_mixing_keeps_documents_whole(spark):
    texts = [f"line {i}\n\n  " + "word " * (5 + i % 11) + "\nend" for i in range(60)]
    rows = [(i, t, "abc"[i % 7 % 3]) for i, t in enumerate(texts)]
    mixed = stages.mix_sources(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "").collect()
    assert mixed and all(r["text"] == texts[r["doc_id"]] for r in mixed)
