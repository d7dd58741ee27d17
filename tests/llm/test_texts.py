"""Fingerprints, repeated passages, main texts and quality rules on small made-up texts."""

import hashlib
import random
import re
from collections import Counter

import pytest

from ledgerlake.llm import chunks, fingerprints, main_text, quality


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


def distance(a, b):
    row = [*range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_distance():
    rng = random.Random(1)
    for _ in range(500):
        a, b = ("".join(rng.choices("abcd", k=rng.randint(0, 12))) for _ in range(2))
        assert fingerprints.edit_distance(a, b) == distance(a, b)


def test_fingerprints_follow_edits(spark):
    rng = random.Random(5)
    rows = [(3 * i, prose(rng, rng.randint(100, 600))) for i in range(40)] + [(200, None), (201, ""), (202, "é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 id", "2 part").repartition(5)
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    texts = [t or "" for _, t in rows]
    for (key, _), own, following in zip(rows, texts, texts[1:] + texts[:1]):
        half = len(own) // 2
        edited = own[: len(own) - half] + following[:half]
        assert got[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[key].fingerprint == fingerprints.fingerprint(own) and got[key].n_chars == len(own)
        if len(own) > 100:
            assert 0.2 < got[key].near_edited < 0.9 and got[key].near_next < 0.2
    assert fingerprints.compare_with_edits(docs.where("false")).count() == 0


def test_neighbours_across_ranges(spark, monkeypatch):
    starts = fingerprints._range_starts
    monkeypatch.setattr(fingerprints, "_range_starts", lambda ids: starts(ids, rows=20))
    rows = [(5 * i, f"text number {i} " * 3) for i in range(300)]
    got = {r.doc_id: r.edited_sha256 for r in fingerprints.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for (key, own), (_, following) in zip(rows, rows[1:] + rows[:1]):
        half = len(own) // 2
        assert got[key] == hashlib.sha256((own[: len(own) - half] + following[:half]).encode()).hexdigest()


def test_repeated_passages(spark):
    rng = random.Random(6)
    passage = prose(rng, 60)
    rows = [(1, f"{prose(rng, 80)} {passage} {prose(rng, 30)}"), (2, f"{prose(rng, 33)} {passage} {prose(rng, 90)}"),
            (3, prose(rng, 200)), (4, None), (5, ""), (6, "so " * 300), (7, "so " * 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 digest", "2 first")
    got = {r.doc_id: r for r in chunks.remove_repeats(docs).collect()}
    assert [k for k, r in got.items() if r.n_removed] == [2]
    (found,) = got[2].passages
    removed = rows[1][1][found.start : found.end]
    assert found.first_doc_id == 1 and len(removed.split()) >= 20 and removed.strip() in passage
    assert got[2].text == rows[1][1].replace(removed, "")
    assert all(got[k].text == t for k, t in rows if k != 2)
    assert chunks.remove_repeats(docs.where("false")).count() == 0


def test_common_phrases_are_no_passage(spark):
    rng = random.Random(8)
    text = prose(rng, 100)
    ends, _ = chunks.chunks(text.encode())
    # Each chunk is known from a document of its own; the 16 characters before it decide where it starts.
    rows = [(i, f"{prose(rng, 20)} {text[max(0, a - 16) : b]} {prose(rng, 20)}") for i, (a, b) in enumerate(zip([0, *ends], ends))]
    rows += [(100, text), (101, "x" + " long" * 30), (102, "x" + " long" * 30)]
    got = {r.doc_id: r.n_removed for r in chunks.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [k for k, n in got.items() if n] == [102]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>One<br>two &eacute;<p>Three</article><footer>(c)</footer>", "A & B\n\nOne two é\n\nThree"),
        ('<script>var t="</p>";</script><article><p>Text</p><div class="comments"><p>First!</p></div><p>End</p></article>', "Text\n\nEnd"),
        (f"<div><a>Home</a> <a>News</a></div><div>{'long text ' * 20}</div><p>short</p><form>Name</form><div class=footer>about</div>", "long text " * 19 + "long text\n\nshort"),
    ],
)
def test_main_text(html, text):
    assert main_text.extract(html) == text


ARTICLE = f"<h1>Title</h1><p>{'long text ' * 20}</p>"


@pytest.mark.parametrize(
    "html",
    [
        "<div class='content with-sidebar'><article>{}</article><div class=sidebar>More</div></div>",
        "<article class='post has-comments'>{}<div class=comments><article class=comment>First!</article></div></article>",
        "<form action=/page.aspx><nav>Menu</nav><article>{}</article><aside><article>Teaser</article></aside></form>",
        "<article class='post has-comments'>{}</article><aside><article>Teaser</article></aside>",
        "<main><div class='content with-sidebar'><article>{}</article></div><div id=comments><article>First!</article></div></main>",
        "<main><div class='content with-sidebar'>{}<div class=sidebar>More</div></div></main>",
        "<div class='content with-sidebar'>{}<div class=sidebar>More</div></div>",
        "<form action=/page.aspx><nav>Menu</nav><div>{}</div></form>",
        "<div>{}</div><div class=comments>" + "<p>I have much more to say about this. </p>" * 20 + "</div>",
    ],
)
def test_wrappers_named_after_something_else(html):
    assert main_text.extract(html.format(ARTICLE)) == "Title\n\n" + " ".join(["long text"] * 20)


def test_dropped_lines_do_not_cut_off_headings():
    share, long = "<div class=share>Share</div><div class=advert>Buy</div><div class=notice>New</div>", "long text " * 20
    html = f"<a>Home</a><h1>Title</h1>{share}<p>By Ann</p>{share}<p>{long}</p>{share}<p>The end.</p><ul><li><a>More</a></ul><p>About"
    assert main_text.extract(html) == f"Title\n\nBy Ann\n\n{long.strip()}\n\nThe end."


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "u", None, 2), (1, "u", "<p>Hi", 2)], "page_id long, url string, html string, n_chars int")
    assert sorted((r.text, r.n_chars) for r in main_text.extract_pages(pages).collect()) == [("", 0), ("Hi", 2)]


def test_quality_measures(spark):
    rng = random.Random(7)
    texts = [None, "", " \n ", "a b c", "a a a a a", "x\ny\nx\n \nx", "the #of* $and " * 40, prose(rng, 300) + " the of and" * 5]
    texts += [" ".join(rng.choices("abcde", k=rng.randint(1, 60))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 m")
    for r in quality.judge(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.split()]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), len("".join(words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)
        )
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_stop_words_are_asked_of_languages_with_a_list(spark):
    text = prose(random.Random(9), 200)
    rows = [(i, text, lang) for i, lang in enumerate(["pl", "ru", "tr", "en", "de-AT", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [r.kept for r in quality.judge(docs).orderBy("doc_id").collect()] == [True] * 3 + [False] * 3
    assert not any(r.kept for r in quality.judge(docs.drop("lang")).collect())


def test_text_about_searching_and_sharing_stays():
    parts = ['<h2 id="search-algorithms">Search</h2>', '<section id="related-work"><p>Others did it too.</p></section>', '<p class="social-history">It was long ago.</p>']
    long = "<p>" + "A paragraph that goes on for a while. " * 5 + "</p>"
    menu = '<div class="share-bar">Share this</div><p class="advert">Buy it</p><div id="comments">First!</div>'
    for element in ("article", "div"):
        got = main_text.extract(f"<body><{element}>{long}{''.join(parts)}{menu}{long}</{element}></body>").split("\n\n")
        assert got[1:4] == ["Search", "Others did it too.", "It was long ago."] and len(got) == 5
