"""Personal data, languages, main text, piece ids and repeated passages on small made-up rows."""

from __future__ import annotations

import random
import re
from html import unescape

import numpy as np
import sentencepiece

from wattlens.llm import html_text, language_id, personal_data, piece_encoding, substring_dedup

WORDS = "river stone window quiet garden letter market silver morning paper bridge candle".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_certain_spans_match_the_plain_patterns():
    """Addresses and numbers are made up for the test."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    digits = lambda t: re.sub("[^0-9]", "", t)
    luhn = lambda d: sum(sum(divmod(2 * int(c), 10)) if i % 2 else int(c) for i, c in enumerate(reversed(d))) % 10 == 0
    passes = {
        "email": lambda t: True,
        "ip": lambda t: all(int(p) <= 255 for p in t.split(".")),
        "card": lambda t: 16 <= len(digits(t)) <= 19 and luhn(digits(t)),
        "phone": lambda t: 8 <= len(digits(t)) <= 15,
    }
    rng = random.Random(1)
    parts = ["a", "b.c", "@", ".", "1.2.3.4", "256", "4111 1111 1111 1111", "+1 (555) 010-2030", " ", "+", "-", "é", "x@y.z", "0", "9"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 9)))
        expected = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if passes[k](m[0])]
        assert personal_data.certain_spans(text) == expected, text


def test_personal_data_is_found_and_redacted(documents):
    """All numbers and addresses are made up for the test."""
    rng = random.Random(2)
    secret = lambda: rng.choice([f"+1 (555) {rng.randint(100, 999)}-{rng.randint(1000, 9999)}", f"ann.{rng.randint(1, 99)}@mail.example.com", f"10.{rng.randint(0, 255)}.3.4"])
    texts = [f"{prose(rng, 60)} {secret()} {prose(rng, 150)}" for _ in range(80)] + [None, "", prose(rng, 300)]
    docs = documents(texts)
    weights = personal_data.learn(docs)
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs, weights).collect()}
    for i, text in enumerate(texts):
        certain = ",".join(f"{k}:{a}:{b}" for k, a, b in personal_data.certain_spans(text or ""))
        assert set(filter(None, certain.split(","))) <= set(rows[i].spans.split(","))
    assert all(rows[i].spans == "" for i in (80, 81, 82))
    clean = {r.doc_id: r.text for r in personal_data.redact(docs, weights).collect()}
    assert clean[80] is None and clean[81] == "" and clean[82] == texts[82]
    assert not any(personal_data.certain_spans(t or "") for t in clean.values())
    assert all("[" in clean[i] for i in range(80))


def test_the_network_tags_spans_across_windows():
    rng = random.Random(3)
    number = lambda: "".join(rng.choice("0123456789") for _ in range(15))
    check = lambda d: next(d + c for c in "0123456789" if personal_data._is_card(d + c))
    weights = personal_data.fit([f"{prose(rng, 3)} {check(number())} {prose(rng, 3)}"[:80] for _ in range(300)] + [prose(rng, 12)[:80] for _ in range(300)])
    hits = 0
    for start in range(190, 290, 5):
        wrong = next(n for n in iter(lambda: number() + "0", None) if not personal_data._is_card(n))
        text = prose(rng, 80)[:start] + f" {wrong} " + prose(rng, 80)
        hits += [("card", start + 1, start + 17)] == next(personal_data.all_spans([text], weights))[1]
    assert hits >= 18


def test_languages_of_held_out_documents(spark, documents):
    rng = random.Random(4)
    letters = {"xa": "aeioulmn", "xb": "krtszgdu", "xc": "éèçàpqvb"}
    made = lambda lang: " ".join("".join(rng.choice(letters[lang]) for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(8, 200)))
    rows = [(i, made(lang := rng.choice(list(letters))), lang) for i in range(400)] + [(900, None, "xa"), (901, "12 !", "xb"), (902, "", None), (903, made("xa"), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify(docs, *language_id.learn(docs)).join(docs.select("doc_id", language_id.is_held_out(docs.doc_id).alias("out")), "doc_id").collect()}
    held = [i for i, _, lang in rows[:400] if found[i].out]
    assert len(held) > 50
    assert np.mean([found[i].lang_pred == rows[i][2] for i in held]) > 0.97
    assert all(found[i].lang_pred == "und" for i in (900, 901, 902)) and found[903].lang_pred == "xa"
    assert all(0 <= r.score <= 1 for r in found.values())
    no_language = docs.selectExpr("doc_id", "text", "cast(null as string) as lang")
    assert {r.lang_pred for r in language_id.identify(no_language, *language_id.learn(no_language)).collect()} == {"und"}


def test_main_text_without_the_parts_around_it(spark):
    """The pages are made up for the test."""
    story = "".join(f"<p>Paragraph {i} tells of <b>rain</b>&amp;wind,  and\n<a href='#'>more</a>.</p>" for i in range(6))
    told = [f"Paragraph {i} tells of rain&wind, and more." for i in range(6)]
    pages = [
        f"<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><article><h1>Rain</h1>{story}</article><footer>(c) us</footer>",
        f"<body><div id=menu><ul><li><a href=x>One</a><li><a href=y>Two</a></ul></div><div class='content'><h1>Rain</h1>{story}</div>"
        "<div class='comments'><p>I like this long story about the rain very much indeed.</p></div><form>Mail <input name=m></form>"
        "<div class='cookie-notice'>We use cookies</div><script>var a = '<p>no</p>';</script></body>",
        None, "", "<p>", "plain <text", "<!-- open",
    ]
    df = spark.createDataFrame([(i, f"http://{i}", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    rows = {r.page_id: r for r in html_text.extract_text(df).collect()}
    assert rows[0].text == rows[1].text == "\n".join(["Rain", *told])
    assert [rows[i].text for i in (2, 3, 4, 6)] == [""] * 4 and rows[5].text.startswith("plain")
    assert all(r.n_chars == len(r.text) and r.url == f"http://{r.page_id}" for r in rows.values())


def test_wrappers_and_icons_do_not_hide_the_main_text():
    """The pages are made up for the test."""
    story = [f"Paragraph {i} tells of a long and quiet day in the rain." for i in range(6)]
    body = "".join(f"<p>{line}</p>" for line in story)
    side = "<div class='sidebar'><p>Our shop has umbrellas.</p></div><div id='comment-list'><p>I like this.</p></div>"
    for names in ("content has-sidebar", "elementor-widget elementor-widget-theme-post-content", "post comments-open", "widget", "sidebar-container"):
        assert html_text.main_text(f"<body><div class='{names}'>{body}{side}</div></body>").split("\n") == story, names
    for icon in ("<svg class='i'/>", "<svg/>", '<svg viewBox="0 0 1 1" />', "<svg class='i'><path d='M0'/><text>no</text></svg>"):
        assert html_text.main_text(f"<body><div>{icon}{body}</div></body>").split("\n") == story, icon
    long_comments = "<div class='comments'>" + "<p>I like this long story about the rain very much indeed.</p>" * 20 + "</div>"
    assert html_text.main_text(f"<body><div>{body}</div>{long_comments}</body>").split("\n") == story


def test_adverts_longer_than_the_article_stay_out():
    """The pages are made up for the test."""
    advert = "<p>Buy our very good umbrellas today, they keep the rain off all day long.</p>" * 9
    for names in ("ad", "widget", "cookie-notice", "sidebar", "promo-box"):
        assert html_text.main_text(f"<body><div class='{names}'>{advert}</div><article><h1>Rain</h1><p>It rained.</article></body>") == "Rain\nIt rained.", names
    assert html_text.main_text(f"<body><div class=ad>{advert}</div><div><h1>Rain</h1><p>It rained.</p></div></body>") == "Rain\nIt rained."


def test_headings_and_short_sections_are_kept():
    """The pages are made up for the test."""
    long = "<p>This paragraph tells of a long and quiet day in the rain, and of the night.</p>" * 4
    sections = f"<h1>Rain</h1><section><h2>Day</h2>{long}</section><section><h2>Night</h2><p>Dark.</p></section><section><h2>End</h2><ul><li>Bye.</ul></section>"
    menu = "<div><ul><li><a href=x>One</a><li><a href=y>Two</a></ul></div>"
    expected = ["Rain", "Day", *[re.sub("<.*?>", "", long[: len(long) // 4])] * 4, "Night", "Dark.", "End", "Bye."]
    for page in ("<main>{}</main>", "<article>{}</article>", "<main><div><article>{}</article></div></main>", "<div class=content>{}</div>"):
        assert html_text.main_text(f"<body><nav><a href=x>Home</a></nav>{menu}{page.format(sections)}{menu}</body>").split("\n") == expected, page
    assert html_text.main_text(f"<body><h1>Rain</h1>{menu}<div><h2>Day</h2>{long}</div></body>").split("\n") == expected[:6]
    assert html_text.main_text(f"<main><h1>Rain</h1><article><h2>Day</h2>{long}</article>{menu}</main>").split("\n") == expected[:6]


def test_texts_of_the_pages_are_their_articles(spark, data_root):
    """Every page of the tables holds its text in one article, whose blocks plain patterns can cut out."""
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    found = {row["page_id"]: row["text"] for row in html_text.extract_text(pages).collect()}
    for page in pages.collect():
        article = re.search("<article>(.*)</article>", page["html"] or "", re.DOTALL)
        blocks = re.split("</?(?:h1|p|ul|li)>", article[1]) if article else []
        lines = (" ".join(unescape(re.sub("<[^>]+>", "", block.replace("<br>", " "))).split()) for block in blocks)
        assert found[page["page_id"]] == "\n".join(filter(None, lines)), page["page_id"]


def test_pieces_equal_the_library_and_decode_to_the_text(documents):
    model = sentencepiece.SentencePieceProcessor(model_file=piece_encoding.model_path())
    rng = random.Random(5)
    parts = [" ", "  ", "the", "ing", "\n", "é", "日本", "\N{GRINNING FACE}", "ter", "x", "Unbelievable", "'", "0x", "\t", "tion", "<s>"]
    texts = [None, "", " ", *("".join(rng.choice(parts) for _ in range(rng.randint(1, 12))) for _ in range(400))]
    encoded = piece_encoding.encode_documents(documents(texts))
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: model.encode(t or "") for i, t in enumerate(texts)}
    assert all(r.restored for r in encoded.collect())
    assert {r.doc_id: r.text for r in piece_encoding.decode_documents(encoded).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_passages_shared_by_documents_are_found(documents):
    rng = random.Random(6)
    own = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(n))
    passage = own(60)
    texts = [own(100) + " " + passage + " " + own(90), own(300), passage + own(40), own(7) + "\n" + passage, None, "", own(200) * 2]
    rows = substring_dedup.repeated_passages(documents(texts)).collect()
    assert {r.doc_id for r in rows} == {0, 2, 3}
    for r in rows:
        assert texts[r.doc_id].encode()[r.start : r.start + r.length].decode() in passage
        assert r.length > len(passage) / 2 and r.first_id == 0 and r.kept == (r.doc_id == 0)
    assert substring_dedup.repeated_passages(documents([])).count() == 0


def test_every_passage_of_51_words_is_found():
    """Compared by runs alone, which is what documents are joined on."""
    rng = random.Random(7)
    own = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 9))) for _ in range(n))
    runs = lambda data: {data[a:b] for a, b in zip(*map(np.ndarray.tolist, substring_dedup.run_bounds(data)))}
    for _ in range(1500):
        passage = own(51)
        one, other = (f"{own(rng.randint(0, 40))} {passage} {own(rng.randint(0, 40))}".encode() for _ in range(2))
        assert runs(one) & runs(other), passage
    assert runs(b"ab" * 300) and not runs(b"") and not runs(b"x" * 149) and runs(b"x" * 150) == {b"x" * 150}


def test_text_shared_by_later_documents_only_is_kept_once(documents):
    rng = random.Random(8)
    own = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 9))) for _ in range(n))
    licence, notice = own(60), own(60)
    copied = f"{own(200)} {licence} {own(150)} {notice} {own(80)}"
    texts = [f"{own(50)} {licence} {own(50)}", f"{notice} {own(90)}", copied, copied, copied]
    rows = substring_dedup.repeated_passages(documents(texts)).collect()
    for i in (2, 3, 4):
        parts = sorted((r.start, r.length, r.first_id) for r in rows if r.doc_id == i)
        assert [first for _, _, first in parts] == [2, 0, 2, 1, 2]
        assert sum(n for _, n, _ in parts) == len(copied) and parts[0][0] == 0
        for start, length, first in parts:
            assert copied[start : start + length] in texts[first]
    assert all(r.kept == (r.doc_id == r.first_id) for r in rows)
    assert {r.first_id for r in rows if r.kept} == {0, 1, 2}


def test_passages_of_real_documents_stand_where_they_are_said_to(spark, tiny):
    """All shared passages of 51 words, found by comparing them word by word, against the reported parts."""
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    parts, owners, windows = {}, {}, []
    for row in substring_dedup.repeated_passages(spark.read.parquet(f"{tiny}/documents.parquet")).collect():
        text = texts[row["doc_id"]][row["start"] : row["start"] + row["length"]]
        assert text in texts[row["first_id"]] and row["kept"] == (row["doc_id"] == row["first_id"])
        parts.setdefault(row["doc_id"], []).append((row["start"], row["start"] + row["length"]))
    for doc_id, text in texts.items():
        words = [m.span() for m in re.finditer(rb"\S+", text)]
        for (start, _), (_, end) in zip(words, words[50:]):
            owners.setdefault(text[start:end], set()).add(doc_id)
            windows.append((doc_id, start, end))
    shared = [w for w in windows if len(owners[texts[w[0]][w[1] : w[2]]]) > 1 and w[2] - w[1] >= 228]
    assert len(shared) > 1000
    for doc_id, start, end in shared:
        assert any(a < end and start < b for a, b in parts.get(doc_id, ())), (doc_id, start)
