"""Learnt models on held-out rows, page extraction and token counts. All texts are made up for the tests."""

import base64
import random

import numpy as np

from tidemark.llm import gru, language, main_text, toxicity
from tidemark.llm.token_counts import TrieCounter, count_tokens, unigram_scores


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    gates, u = rng.normal(size=(4, 3, 6)), rng.normal(size=(2, 6))
    weight = rng.normal(size=(4, 3, 2)).astype(np.float32)

    def loss(g, u):
        return float((gru.scan(g.astype(np.float32), u.astype(np.float32))[0] * weight).sum())

    d_gates, d_u = gru.scan_back(weight, gru.scan(gates.astype(np.float32), u.astype(np.float32))[1], u.astype(np.float32))
    for array, found in ((gates, d_gates), (u, d_u)):
        for i in list(np.ndindex(array.shape))[::5]:
            before, array[i] = array[i], array[i] + 1e-2
            up = loss(gates, u)
            array[i] = before - 1e-2
            down = loss(gates, u)
            array[i] = before
            assert abs((up - down) / 2e-2 - found[i]) < 2e-2


def made_up_words(rng, letters, n):
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n)]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(3)
    words, bad = made_up_words(rng, "aeioulmnrst", 400), ["zzkrax", "zzkrum", "zzkrid"]
    rows = []
    for i in range(500):
        text = [rng.choice(words) for _ in range(rng.randint(5, 150))]
        if i % 3 == 0:
            text[rng.randrange(len(text))] = rng.choice(bad)
        rows.append((i, " ".join(text), int(i % 3 == 0), "x"))
    model = toxicity.fit([r[1] for r in rows[:400]], [r[2] for r in rows[:400]])
    docs = spark.createDataFrame([*rows[400:], (900, None, 0, ""), (901, "", 0, ""), (902, "!", 0, "")], "doc_id long, text string, truth int, toxicity string")
    got = toxicity.score(docs, model).collect()
    assert len(got) == 103 and all(0 <= r.toxicity <= 1 for r in got)
    assert sum((r.toxicity >= 0.5) == r.truth for r in got) >= 88
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_toxicity_without_both_classes():
    assert (toxicity.fit([], []).scores(["a", None]) < 0.5).all()
    assert (toxicity.fit(["a b"], [1]).scores(["a"]) > 0.5).all()


def test_windows_cover_every_word():
    lengths = np.array([0, 1, 47, 48, 49, 500])
    places, owner = toxicity.windows(lengths)
    assert set(places[places >= 0]) == set(range(lengths.sum())) and set(owner) == {1, 2, 3, 4, 5}


def test_language_on_held_out_texts(spark):
    rng = random.Random(5)
    tongues = {"aa": "aeioulmn", "bb": "bcdfgeio", "cc": "éèàçrstp"}
    rows = [(i, " ".join(made_up_words(rng, tongues[lang], 30)), lang) for i in range(90) for lang in [sorted(tongues)[i % 3]]]
    model = language.fit([r[1] for r in rows[:60]], [r[2] for r in rows[:60]], steps=120)
    odd = [(100, None, None), (101, "12 !?", None), (102, "", None), (103, "a" * 5000, None)]
    got = {r.doc_id: r for r in language.identify(spark.createDataFrame(rows[60:] + odd, "doc_id long, text string, lang string"), model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in rows[60:]) >= 29
    assert [got[i].lang_pred for i in (100, 101, 102)] == ["und"] * 3 and got[103].lang_pred == "aa"
    assert language.fit([], []).predict(["a"])[0] == ["und"]
    assert language.fit(["some text", None, ""], ["en", "fr", "de"]).predict(["English text", "½ ²", "٣"])[0] == ["en", "und", "und"]
    assert language.identify(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0


def test_toxic_documents_go_and_others_stay_as_they_are(spark):
    rng = random.Random(4)
    words = made_up_words(rng, "aeioulmnrst", 200)
    rows = [(i, " ".join([*rng.choices(words, k=30), *(["zzkrax"] * (i % 4 == 0))]), i) for i in range(400)] + [(900, None, 1), (901, "", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _toxicity_score int")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    kept = toxicity.drop_toxic(docs, labels)
    left = {tuple(r) for r in kept.collect()}
    assert kept.columns == docs.columns and left <= set(rows) and {rows[-1], rows[-2]} <= left
    assert sum((r[0] % 4 == 0) != (r not in left) for r in rows[:400]) <= 12
    assert toxicity.drop_toxic(docs.limit(0), labels).count() == 0


def test_words_without_gaps_are_read_in_pieces():
    assert toxicity.split_words("あ" * 20 + " ab") == ["あ".encode() * 8, "あ".encode() * 8, "あ".encode() * 4, b"ab"]


def test_main_text_keeps_the_article():
    page = """<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body><nav><ul><li><a>Menu</a></ul></nav>
      <div class="cookie-notice">Accept?</div><article><h1>Head &amp; more</h1><p><b>One
      two<br>three<p>Caf&eacute;&nbsp;4 &lt; 5</p><div class="comments"><p>First!</p></div><form><p>Mail</p></form></article>
      <aside>Side</aside><footer>&copy; Me</footer></body></html>"""
    assert main_text.main_text(page) == "Head & more\nOne two three\nCafé 4 < 5"


def test_main_text_without_semantic_elements():
    body = "".join(f"<div>{'Words of the story go on and on. ' * 3}{i}</div>" for i in range(5))
    page = f"<div><a href=x>Home</a></div><div><a>News</a></div><div>Log</div><div><a>A</a></div><div><a>B</a></div><div><a>C</a></div>{body}<div>End.</div><div>© 2020 Site</div>"
    found = main_text.main_text(page).split("\n")
    assert len(found) == 6 and found[-1] == "End."


def test_main_text_beside_teasers():
    story = [f"{'Words of the story go on and on. ' * 3}{i}" for i in range(5)]
    teasers = "<article><a href=x>Another story</a></article>" * 4
    page = "".join(f"<div>{line}</div>" for line in story)
    assert main_text.main_text(page + teasers).split("\n") == story
    assert main_text.main_text(teasers + page).split("\n") == story


def test_main_text_keeps_marked_headings_wrappers_and_links():
    story = "Words of the story go on and on. " * 4
    page = f"<div class='content no-sidebar'><p>{story}</p><h2 id='related'>Work</h2><p><a>See there</a></p><p>Copyright law is old.</p><p>{story}</p></div>"
    expected = [story.strip(), "Work", "See there", "Copyright law is old.", story.strip()]
    assert main_text.main_text(page).split("\n") == expected
    assert main_text.main_text(page.replace("no-sidebar", "social")).split("\n") == expected


def test_main_text_without_compound_names_of_boilerplate():
    story = "Words of the story go on and on. " * 4
    chat = "What a reader has to say about it all. " * 9
    page = f"""<body class="has-comments"><div class="page sidebar-right"><article><h1>Head</h1><p>{story}</p>
      <div class="comment-list"><p>{chat}</p></div><div class='newsletter-signup'>{chat}</div><p class=ad>Buy<p>5<!-- -->% more<script>x</script>
      <section id="related-work"><h2>Related work</h2><p>{chat}</p></section><div class="related-links"><a href=x>Another story</a></div></article></div>
      <section id="comments-section"><article><p>{chat}</p></article></section><div class='site-footer'><p>{chat}</p></div><div><p>{chat[:200]}</p></div></body>"""
    assert main_text.main_text(page).split("\n") == ["Head", story.strip(), "5% more", "Related work", chat.strip()]


def test_main_text_goes_on_after_a_list_of_links():
    story, links = "Words of the story go on and on. " * 4, [f"Source {i}" for i in range(5)]
    listed = "".join(f"<li><a href=x>{link}</a>" for link in links)
    page = f"<div id=menu><ul>{listed}</ul></div><div id=text><p>{story}</p><ul>{listed}</ul><p>So it ends.</p></div><div><ul>{listed}</ul></div><div>Imprint</div>"
    assert main_text.main_text(page).split("\n") == [story.strip(), *links, "So it ends."]


def test_main_text_of_odd_pages(spark):
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "plain"), (4, "u", "<p>a <b"), (4, "u", "<nav>never closed")], "page_id long, url string, html string")
    assert [r.text for r in main_text.extract(pages).collect()] == ["", "", "plain", "a <b", ""]


def best_count(word, scores, unknown):
    """Fewest assumptions: tries every segmentation of a short word."""
    if not word:
        return 0.0, 0
    options = []
    for i in range(1, len(word) + 1):
        score = scores.get(word[:i], unknown if i == 1 else None)
        if score is not None:
            rest, n = best_count(word[i:], scores, unknown)
            options.append((score + rest, n + 1))
    return max(options, key=lambda o: o[0])


def test_token_counts_match_every_segmentation(spark, tmp_path):
    rng = random.Random(6)
    pieces = [b"a", b"b", b" ", "é".encode(), b"ab", b"abb", b"ba", b" a", b"bbb", b" ab"]
    ranks = {p: i for i, p in enumerate(pieces)}
    scores = unigram_scores(ranks)
    counter = TrieCounter(scores)
    words = ["".join(rng.choice("abcé") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    counter.add(set(words))
    assert all(counter.known[w] == best_count(w.encode(), scores, counter.unknown)[1] for w in words)
    path = tmp_path / "ranks"
    path.write_bytes(b"\n".join(base64.b64encode(p) + b" %d" % r for p, r in ranks.items()))
    docs = spark.createDataFrame([(1, "ab ab"), (2, None), (3, ""), (3, "ab")], "doc_id long, text string")
    assert [r.n_tokens for r in count_tokens(docs, str(path)).collect()] == [2, 0, 0, 1]
