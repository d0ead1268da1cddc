"""Language, toxicity, leaks and main text: held-out accuracy and odd rows."""

import random

from geomarts.llm import decontamination, html_text, language, toxicity

from .conftest import prose

ALPHABETS = {"aa": "abcdefghij", "bb": "hijklmnopq", "cc": "éàlmnopqrs"}


def text_in(lang, seed, words=60):
    chance = random.Random(seed)
    return " ".join("".join(chance.choices(ALPHABETS[lang], k=chance.randint(2, 8))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    rows = [(f"{text_in(lang, k)}", lang) for lang in ALPHABETS for k in range(40)]
    profiles = language.learn_profiles(spark.createDataFrame(rows, "text string, lang string"))
    assert list(profiles) == sorted(ALPHABETS)
    new = spark.createDataFrame([(text_in(lang, 1000 + k, 12), lang) for lang in ALPHABETS for k in range(30)], "text string, lang string")
    found = new.select("lang", language.language_of(profiles)("text").alias("found")).collect()
    assert sum(r.lang == r.found.lang_pred for r in found) >= 0.95 * len(found)
    assert all(0 <= r.found.score <= 1 for r in found)


def test_texts_without_language(docs, no_docs):
    find = language.language_of(language.learn_profiles(docs))
    got = {r.doc_id: r.found for r in docs.select("doc_id", find("text").alias("found")).collect()}
    assert {k for k, f in got.items() if f.lang_pred == "und"} == {0, 1, 2, 3}
    assert got[5].lang_pred == "en"
    assert language.learn_profiles(no_docs) == {}
    assert {r[0].lang_pred for r in docs.select(language.language_of({})("text")).collect()} == {"und"}


def test_toxic_words_are_learnt(spark):
    # Made-up insults mark the toxic texts.
    chance = random.Random(1)
    rows, labels = [], []
    for k in range(600):
        toxic = k % 6 == 0
        words = prose(k, 60).split() + chance.sample(["zuxwag", "vowquz", "wagwhy"], 2) * toxic
        chance.shuffle(words)
        rows.append((k, " ".join(words)))
        labels.append((k, int(toxic)))
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.learn(docs.where("doc_id < 400"), labels.where("doc_id < 400"))
    got = toxicity.score(docs.where("doc_id >= 400"), model).collect()
    assert all(r.predicted == (r.doc_id % 6 == 0) for r in got)


def test_toxicity_of_odd_rows(docs, no_docs):
    labels = docs.selectExpr("doc_id", "nullif(doc_id % 3, 2) toxic")
    for known in (labels, labels.where("false")):
        got = toxicity.score(docs, toxicity.learn(docs, known)).collect()
        assert len(got) == 13
        assert all(0 <= r.score <= 1 for r in got)
    assert toxicity.score(no_docs, toxicity.learn(no_docs, labels)).count() == 0


def plain_distance(pattern, text):
    last = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        row = [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
        last = row
    return min(last)


def test_edit_distance():
    chance = random.Random(1)
    for _ in range(500):
        pattern, text = ("".join(chance.choices("abc", k=chance.randint(1, n))) for n in (90, 40))
        assert decontamination.edit_distance_within(pattern, text) == plain_distance(pattern, text)


def test_leaks(spark, docs, no_docs):
    items = [(k, prose(500 + k, 40)) for k in range(5)]
    half = len(items[1][1]) // 2
    edited = items[2][1][:50] + "#" + items[2][1][51:]
    texts = [f"{prose(1, 50)} {items[0][1].upper()} {prose(2, 9)}", f"{prose(3, 30)}\n{items[1][1][half:]}", f"{edited}  {items[3][1][:half]}", items[4][1][:40], None]
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                       spark.createDataFrame([*items, (8, None), (9, "short"), items[0]], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 0), (1, 1), (2, 2), (2, 3)}
    bench = docs.selectExpr("doc_id item_id", "text")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()} >= {(k, k) for k in range(6, 11)}
    assert decontamination.find_leaks(no_docs, bench).count() == decontamination.find_leaks(docs, bench.where("false")).count() == 0


def ids_found(items, text):
    return [r["item_id"] for r in decontamination.Matcher(list(enumerate(items))).find(text)]


def test_less_than_half_of_an_item_is_no_leak():
    item = prose(700, 60)
    n = len(item)
    for start in range(0, n // 2, 7):
        assert ids_found([item], f"{prose(1, 30)} {item[start : start + n * 2 // 5]} {prose(2, 30)}") == []
        assert ids_found([item], f"{prose(1, 30)} {item[start : start + n // 2 + 1]} {prose(2, 30)}") == [0]


def test_any_half_with_edits_is_a_leak():
    chance = random.Random(5)
    for k in range(400):
        item = prose(k, 90)[: chance.randint(32, 400)].strip()
        length, edits = decontamination.wanted(item)
        start = chance.randint(0, len(item) - length)
        half = list(item[start : start + length])
        for at in chance.sample(range(length), edits):
            half[at] = chance.choice(["", "#", half[at] + "#"])
        text = f"## {''.join(half)} ##"
        # Where a whole word was deleted, a space went with it: one edit more.
        if decontamination.edit_distance_within(item[start : start + length], decontamination.normalize(text)) <= edits:
            assert ids_found([item], text) == [0]


def test_short_items_are_found_whole():
    items = ["who wrote it?", "name the capital of france", "art"]
    assert ids_found(items, "So: Who  wrote it? Name the capitol of France.") == [0, 1]
    assert ids_found(items, "who wrote its name, the capital of francestown, party") == []
    assert ids_found(items, "rename the capital of france (art)") == [2]


def page(k):
    # Made-up pages.
    paragraphs = "".join(f"<p>{prose(k * 50 + i, 30)}. A &amp; b.\n  {prose(k + i, 9)}." for i in range(2 + k % 5))
    return (f"<html><head><title>t</title><script>x='</p>'</script></head><body><nav><ul><li><a href='/'>{prose(k, 2)}</a></li><li><a href='/'>more</a></li></ul></nav>"
            f"<div class='ad'>{prose(k + 7, 8)}.</div><article><h1>{prose(k, 5)}</h1>{paragraphs}</article><footer>&copy; {prose(k + 9, 4)}</footer></body></html>")


def test_main_text_of_held_out_pages(spark):
    trees = html_text.learn(spark.createDataFrame([(page(k),) for k in range(80)], "html string"))
    pages = [page(k) for k in range(100, 160)]
    for html, text in zip(pages, html_text.main_text(pages, trees), strict=True):
        blocks = text.split("\n")
        assert len(blocks) == 1 + html.count(". A &amp; b.")
        assert blocks[1].count(" A & b. ") == 1
    chance = random.Random(3)
    unseen = [html_text.vary(p, chance) for p in pages]
    right = sum(a == b for a, b in zip(html_text.main_text(unseen, trees), html_text.main_text(pages, trees), strict=True))
    assert right >= 0.8 * len(pages)


def test_few_pages_mark_their_article(spark):
    plain = [(f"<html><body><div>{prose(k, 5)}</div></body></html>",) for k in range(3000)]
    pages = spark.createDataFrame([*plain, *[(page(k),) for k in range(30)]], "html string")
    trees = html_text.learn(pages, max_pages=30)
    assert all(html_text.main_text([page(k) for k in range(100, 110)], trees))


def test_odd_pages(spark):
    odd = [None, "", "plain text", "<p>never <b>closed", "</div></p>", "<article></article>", "<div>" * 3000 + "deep"]
    pages = spark.createDataFrame([(k, "u", h, "clash") for k, h in enumerate(odd)], "page_id long, url string, html string, text string")
    for sample in (pages, pages.where("false")):
        got = html_text.extract(pages, html_text.learn(sample)).collect()
        assert [r.n_chars for r in got] == [len(r.text) for r in got]
        assert not any(r.text for r in got if r.page_id in (0, 1, 4, 5))


def test_unclosed_elements_hide_no_article(spark):
    trees = html_text.learn(spark.createDataFrame([(page(k),) for k in range(80)], "html string"))
    plain = page(200)
    want, = html_text.main_text([plain], trees)
    for tag in ("button", "select", "canvas", "noscript"):
        in_menu = plain.replace("<nav>", f"<nav><{tag}>Menu")
        in_body = plain.replace("<article>", f"<{tag}>Open<article>")
        closed_late = in_menu.replace("</body>", f"</{tag}></body>")
        assert html_text.main_text([in_menu, in_body, closed_late], trees) == [want] * 3
    formula = plain.replace("A &amp; b", "so <math><mi>x</mi><annotation>tex</annotation></math> holds", 1)
    assert html_text.main_text([formula], trees) == [want.replace("A & b", "so x holds", 1)]
