"""Main text of made-up pages, and removal of repeated lines against brute force."""

import random
import string

import pytest
from texts import documents, empty, sentence

from transitlake.llm import line_dedup, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<nav><ul><li>Home</li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>A &amp; B</h1></header><p>First&nbsp;<b>bold</b>
 text<br>more<p>Second &lt;p&gt;<script>var t="</p>";</script></p>
<section class="comments"><p>Nice!</p></section></article>
<aside>Side</aside><form><p>Mail</p></form><!-- <p>no</p> --><footer>&copy;</footer></body></html>"""


def test_article_without_its_surroundings(spark):
    rows = [(1, "http://a.example/1", PAGE), (2, None, None), (3, "x", ""), (4, "http://a.example/2", "<p>open <b>tag"),
            (5, "http://a.example/3", "plain < text &unknown; &#233;")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(pages).collect()}
    assert got[1][0] == "A & B\n\nFirst bold text more\n\nSecond <p>"
    assert {i: t for i, (t, _) in got.items() if i > 1} == {
        2: "", 3: "", 4: "open tag", 5: "plain < text &unknown; é"}
    assert all(n == len(t) for t, n in got.values())
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_template_of_a_host_without_named_containers(spark):
    page = "<div><span>Home</span></div><div><p>{}</p></div><div><p>All rights reserved</p></div>"
    rows = [(i, f"http://site.example/{i}", page.format(sentence(i, 20))) for i in range(8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()} == {
        i: sentence(i, 20) for i in range(8)}


def test_template_decides_inside_and_beside_articles(spark):
    teasers = "<div><p>{}</p></div><article>Tea</article><article>{}</article><p>All rights reserved</p>"
    inside = "<article><p>Read our app</p><p>{}</p><p>Thanks for reading</p></article>"
    story = [sentence(i, 20) for i in range(8)]
    rows = [(i, f"http://cards.example/{i}", teasers.format(story[i], f"Card {i}")) for i in range(8)]
    rows += [(10 + i, f"http://inside.example/{i}", inside.format(story[i])) for i in range(8)]
    rows += [(20 + i, f"http://copies.example/{i}", f"<article><p>{story[0]}</p><p>{story[1]}</p></article>") for i in range(8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert [got[i].split("\n\n")[0] for i in range(8)] == story
    assert not any("rights" in got[i] for i in range(8))
    assert [got[10 + i] for i in range(8)] == story
    assert {got[20 + i] for i in range(8)} == {f"{story[0]}\n\n{story[1]}"}


@pytest.mark.parametrize("page", [
    "<form><nav>Home</nav><div><p>{}</p></div><div class='ad'>Buy</div></form>",
    "<form><div class='layout-sidebar'><article>{}</article><div class='sidebar'>" + "More " * 99 + "</div></div></form>",
    "<main><div class='with-sidebar'><article>{}</article><aside>More</aside></div></main>",
    "<article class='post no-comments'>{}</article><div class='related'><article>One</article></div>",
    "<article>{}<div class='comments'>" + "<article>I agree</article>" * 99 + "</div></article>",
])
def test_wrappers_of_the_article_are_not_left_out(page):
    assert main_text.main_text(page.format(sentence(1, 20)), set()) == sentence(1, 20)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.fixture(scope="module")
def edited():
    """Lines with up to four made-up edits at the front, inside and at the end."""
    base = [sentence(s, 10) for s in range(3)]
    edits = [lambda t: t, lambda t: t[1:], lambda t: t[:20] + "é" + t[20:], lambda t: t[:-2], lambda t: "xy" + t,
             lambda t: t[:15] + t[17:], lambda t: "q" + t[1:-1] + "q", lambda t: t[:10] + "zzz" + t[13:], lambda t: "pq" + t[4:]]
    return [(i, "\n".join([f(base[i % 3]), "short", base[(i + 1) % 3][::-1] if i % 4 else ""]), None, None, None)
            for i, f in enumerate(edits)]


def test_repeated_lines_equal_brute_force(spark, edited):
    lines = [(i, n, line) for i, text, *_ in edited for n, line in enumerate(text.split("\n")) if line]
    group = list(range(len(lines)))
    for a in range(len(lines)):
        for b in range(a):
            one, two = lines[a][2], lines[b][2]
            if one == two or distance(one, two) <= min(2, len(one) // 20, len(two) // 20):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    gone = {lines[k][:2] for k, g in enumerate(group) if g != k}
    docs = documents(spark, edited + [(90, None, None, None, None), (91, "", None, None, None)])
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    for i, text, *_ in edited:
        kept = [line for n, line in enumerate(text.split("\n")) if (i, n) not in gone]
        assert (got[i].text, got[i].n_lines, got[i].n_removed) == ("\n".join(kept), 3, 3 - len(kept))
    assert (got[90].text, got[90].n_lines, got[91].text) == (None, 0, "")
    assert line_dedup.remove_repeated_lines(empty(spark)).count() == 0


def test_edits_in_proportion_to_length(spark):
    line = "abcdefghijklmnopqrstuvwxyz0123456789ABCD"
    pairs = [(line[:19], line[:18] + "é"), (line[:20], line[:19] + "é"), (line[:20], line[1:20]), (line[:39], "é" + line[1:38] + "é"),
             (line[:39], line[:20] + "é" + line[20:39]), (line, "é" + line[1:39] + "é"), (line, line[:10] + "éé" + line[10:])]
    rows, want = [], {}
    for k, (one, two) in enumerate(pairs):
        # Each pair gets letters in an order of its own, so that it is near no other pair.
        letters = str.maketrans(line, "".join(random.Random(k).sample(line, len(line))))
        rows += [(2 * k + side, text.translate(letters), None, None, None) for side, text in enumerate((one, two))]
        want |= {2 * k: 0, 2 * k + 1: int(distance(one, two) <= min(2, len(one) // 20, len(two) // 20))}
    got = {r.doc_id: r.n_removed for r in line_dedup.remove_repeated_lines(documents(spark, rows)).collect()}
    assert got == want


def test_variants_of_a_sentence_rarely_meet(spark, monkeypatch):
    words = sentence(5, 30).split(" ")
    rng = random.Random(5)
    other = ["".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(150)]
    variants = [" ".join(words[:i % 30] + [word] + words[i % 30 + 1:]) for i, word in enumerate(other)]
    met = []
    near = line_dedup._near
    monkeypatch.setattr(line_dedup, "_near", lambda pairs, texts: met.append(pairs.count()) or near(pairs, texts))
    docs = documents(spark, [(i, text, None, None, None) for i, text in enumerate(variants)])
    assert {r.n_removed for r in line_dedup.remove_repeated_lines(docs).collect()} == {0}
    assert sum(met) < 10 * len(variants)


def test_many_slight_variants_of_a_line_rarely_meet(spark, monkeypatch):
    # Made-up variants: four capitals are put in, each time elsewhere, so that none are near.
    rng = random.Random(7)
    line = "".join(rng.choices(string.ascii_lowercase, k=600))
    variants = [line[:i] + "".join(rng.choices(string.ascii_uppercase, k=4)) + line[i:] for i in range(600)]
    met = []
    near = line_dedup._near
    monkeypatch.setattr(line_dedup, "_near", lambda pairs, texts: met.append(pairs.count()) or near(pairs, texts))
    docs = documents(spark, [(i, text, None, None, None) for i, text in enumerate(variants)])
    assert {r.n_removed for r in line_dedup.remove_repeated_lines(docs).collect()} == {0}
    assert sum(met) < 10 * len(variants)


def test_divided_groups_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "LARGE", 4)
    rng = random.Random(11)
    lines = []
    for length in (24, 39, 41, 60):
        base = "".join(rng.choices("abcd ", k=length - 1)) + "e"
        for _ in range(40):
            text = base
            for _ in range(rng.randint(1, 4)):
                at = rng.randrange(len(text))
                text = text[:at] + rng.choice(("", "x", "y" + text[at], "aa")) + text[at + 1:]
            lines.append(text)
    group = list(range(len(lines)))
    for a in range(len(lines)):
        for b in range(a):
            if distance(lines[a], lines[b]) <= min(2, len(lines[a]) // 20, len(lines[b]) // 20):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = documents(spark, [(i, text, None, None, None) for i, text in enumerate(lines)])
    got = {r.doc_id: r.n_removed for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == {i: int(g != i or lines[i] in lines[:i]) for i, g in enumerate(group)}


def test_short_lines_are_removed_only_if_equal(spark):
    texts = ["Read more\n\none\n \nRead more", "Read mode\n\n \nRead more\ntwo", "one\ntwo\n\u00a0\n\u00a0"]
    docs = documents(spark, [(i, text, None, None, None) for i, text in enumerate(texts)])
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == {0: ("Read more\n\none\n ", 1), 1: ("Read mode\n\n \ntwo", 1), 2: ("\u00a0\n\u00a0", 2)}
