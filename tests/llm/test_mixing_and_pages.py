import random
from collections import Counter

import pytest

from ledgerline.llm import page_templates, source_mixing

from .texts import ODD, prose


def test_chosen_lengths_meet_the_budget():
    rng = random.Random(1)
    for _ in range(60):
        counts = Counter(rng.randint(1, 90) for _ in range(rng.randint(1, 300)))
        total = sum(n * c for n, c in counts.items())
        budget = rng.randint(0, total)
        chosen = source_mixing.choose_counts(counts, budget)
        assert all(0 <= chosen[n] <= counts[n] for n in chosen)
        reachable = {0}
        for n, c in counts.items():
            reachable = {r + n * k for r in reachable for k in range(c + 1) if r + n * k <= budget}
        if total < source_mixing._OPEN_WORDS and len(counts) < 4:
            assert sum(n * k for n, k in chosen.items()) == max(reachable)
        assert sum(n * k for n, k in chosen.items()) <= budget


def test_sources_meet_their_targets_and_reruns_agree(docs):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(1, 40), None, rng.choice(["a", "b", "b", "b", "b", "c", None])) for i in range(600)]
    rows += [(1000, "w w", None, "tiny"), *ODD]
    frame = docs(rows)
    found = source_mixing.mix_report(frame).collect()
    assert len(found) == len(rows)
    assert all(r.taken <= 3 * r.size for r in found)
    by_target = {}
    for r in found:
        by_target.setdefault((r.target, r.source_size), []).append(r)
    for (target, size), own in by_target.items():
        assert sum(r.size for r in own) == size and target <= 3 * size
        assert abs(sum(r.taken for r in own) - target) <= 1
    assert abs(sum(target for target, _ in by_target) - sum(r.size for r in found)) < 1e-6
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r.size, r.taken)
    assert sorted(map(key, found)) == sorted(map(key, source_mixing.mix_report(frame.repartition(7)).collect()))


def test_the_mix_repeats_documents_with_their_columns(docs):
    rows = [(i, "w " * 10, "en", s) for i, s in enumerate("aaaaaaaaab")]
    frame = docs(rows, ", times int, size int, row int")
    mixed = source_mixing.mix_sources(frame)
    assert mixed.columns == frame.columns
    assert Counter(r.source for r in mixed.collect()) == {"a": 7, "b": 3}
    assert source_mixing.mix_sources(docs([])).count() == 0
    assert source_mixing.mix_report(docs([(1, None), (2, "")])).count() == 2


def page(n: int, fixed: str = "Read our guide") -> str:
    """An invented web page."""
    body = "".join(f"<p>{prose(n * 10 + i, 12)}</p>" for i in range(1 + n % 4))
    return (
        f"<!DOCTYPE html><html><head><title>t{n}</title><script>var t='</p>';</script></head><body><div id=top-menu><a>Home</a></div>"
        f"<div class='main'><h1>Title {n} &amp; more</h1>{body}<p>{fixed}</p></div><form><input><p>mail</form><footer>f{n}</footer></body></html>"
    )


def test_template_text_is_left_out_and_slots_kept(spark):
    rows = [(n, f"http://one.example/{n}", page(n)) for n in range(12)] + [(50, "http://two.example/", page(50)), (51, None, None), (52, "x", "")]
    found = {r.page_id: r for r in page_templates.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for n in range(12):
        assert found[n].text == "\n".join([f"Title {n} & more", *(prose(n * 10 + i, 12) for i in range(1 + n % 4))])
        assert found[n].n_chars == len(found[n].text)
    assert found[50].text.endswith("Read our guide")
    assert found[51].text == found[52].text == ""


def test_copies_of_a_page_are_no_template(spark):
    rows = [(n, f"http://one.example/{n % 7}", page(1)) for n in range(9)] + [(n, f"http://two.example/{n}", page(n % 4)) for n in range(10, 30)]
    found = page_templates.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {n: page_templates.main_text(html) for n, _, html in rows}
    assert all(r.text for r in found)


def plain_page(n: int) -> str:
    """An invented web page whose names say nothing about its parts."""
    body = "".join(f"<p>{prose(n * 10 + i, 30)}</p>" for i in range(1 + n % 4))
    links = "".join(f"<li><a href=/{i}>{prose(n + i, 40)}</a></li>" for i in range(5))
    return (
        f"<html><body><div class=a><ul>{links}</ul></div><div class=b><div class=c>{prose(n + 900, 8)}</div>"
        f"<div class='d d-{n}'><h1>Title {n}</h1><div class=e>{body}<p>Written by us</p></div></div></div><div class=f>{prose(n + 800, 6)}</div></body></html>"
    )


def test_the_template_finds_the_article_without_telling_names(spark):
    rows = [(n, f"http://one.example/{n}", plain_page(n)) for n in range(20)]
    found = page_templates.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        n: "\n".join([f"Title {n}", *(prose(n * 10 + i, 30) for i in range(1 + n % 4))]) for n in range(20)
    }


def test_fixed_texts_are_those_with_the_vector_of_elements(spark):
    """Compared with occurrence vectors that are written out in full."""
    pages = [plain_page(n) for n in range(11)] + [plain_page(3)]
    rows = [("one", hash(page), page) for page in pages]
    [found] = page_templates.host_templates(spark.createDataFrame(rows, "host string, page long, html string")).collect()
    vectors = {}
    for number, html in enumerate(pages[:11]):
        blocks, elements = page_templates.read_blocks(html)
        for token in [(b.place, b.text) for b in blocks] + [(place, "") for place, _ in elements]:
            vectors.setdefault(token, [0] * 11)[number] += 1
    of_elements = [v for (_, text), v in vectors.items() if not text]
    fixed = {page_templates._token(*t) for t, v in vectors.items() if t[1] and all(v) and v in of_elements}
    assert set(found.fixed) == fixed and len(fixed) == 1


def test_no_pages_and_a_very_long_page(spark):
    schema = "page_id long, url string, html string, host string, fixed int"
    assert page_templates.extract_main_text(spark.createDataFrame([], schema)).count() == 0
    text = "word " * 1_000_000
    [row] = page_templates.extract_main_text(spark.createDataFrame([(1, "http://a/", f"<nav>x</nav><p>{text}</p>", "h", 1)], schema)).collect()
    assert row.text == text.strip() and row.n_chars == len(row.text)


@pytest.mark.parametrize("html, text", [
    ("plain  text &lt;b&gt;", "plain text <b>"),
    ("<article><header><h1>A</h1></header><p>b<p>c <i>d</i>e<br>f</article><p>outside", "A\nb\nc de f"),
    ("<body>x<nav>menu<p>y</nav>z<!-- a <p> --><style>p{}</style><div class='post-comments'>hi</div>", "x\nz"),
    ("<p>a<script>never closed <p>b", "a"),
    ("<div title='a > b'>c</div>", "c"),
    ("<html class='no-popup'><body class='has-sidebar'><div class='sidebar'>a</div><div class='with-sidebar'>b</div>", "b"),
    ("<main role=main class=notice><article class='post comments-open'><header class='entry-header'><h1>A</h1></header>b</article></main>", "A\nb"),
    ("<article><div class='entry-header'>A</div>b<div class='comments-area'>c</div><ul id=share-buttons><li>d</ul></article>", "A\nb"),
])
def test_main_text_of_small_pages(html, text):
    assert page_templates.main_text(html) == text
