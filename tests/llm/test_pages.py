import gzip
import hashlib
import random
import time
from pathlib import Path

import pytest

from periodica.llm.html_text import extract_text, host_templates, main_text
from periodica.llm.url_filter import DomainRule, judge_urls
from periodica.llm.warc import archive_pages, read_archives, resolve_revisits, write_archives

PAGES = "page_id long, url string, html string, text string, host string"


@pytest.mark.parametrize(("source", "text"), [
    ("<body><header>Site</header><main><h1>A&amp;B</h1><div class=ad>x</div><p>One <b>tw</b>o<br>3&nbsp;4<p>&lt;b&gt;<ul><li>a<li>b</ul></main>"
     "<aside>no</aside><div id='comments'><p>c</p></div>", "A&B One two 3 4 <b> a b"),
    ("<script>a='<p>'</script><article class='post comments-open'>kept<section class=comment-list><article>gone</article></section>", "kept"),
    ("<form id=page><article>x</article><input></form>", "x"),
    ("<body><header>Site name</header><h1>T</h1><p>Text</p>", "T Text"),
    ("<article><header><h1>Title</h1></header><div class='share-price'><p>The share price rose.</p></div>"
     "<section class=related-work><h2>Related work</h2></section><div class='share-buttons'>Tweet</div>"
     "<div class='related posts'>More</div></article>", "Title The share price rose. Related work"),
    ("<p title='a > b' data-x=\"c > d\">one</p><p title='open>two <b>three</b>", "one two three"),
    ("<!-- <p>no</p> --><p>yes</p><SCRIPT>no</script ><!-- no", "yes"),
    ("no  markup, a < b", "no markup, a < b"), ("", ""), ("<article>cut <p off", "cut <p off"),
])
def test_main_text(source, text):
    assert main_text(source) == text


@pytest.mark.parametrize("part", ["<a", '<a "', "<a ='>'", '<a class="', "<a b=", "<b>", "</i>", "<ul>", "<li>x", "<!--", "<!", "&", "<script", "<p><button>"])
def test_a_megabyte_of_broken_markup_takes_seconds(part):
    """Made-up pages: one piece of markup over and over, alone, with an end, and after as many open elements."""
    many = part * (1_000_000 // len(part))
    began = time.monotonic()
    for source in (many, many + ">", "<a x='" + many, "<b>" * 100_000 + many):
        main_text(source)
    assert time.monotonic() - began < 40


def test_template_subtrees_are_deleted(spark):
    """Made-up site: an unnamed block on every page, and a paragraph that several articles quote."""
    page = "<div class=z9>Follow us <i>here</i></div><article><p>Story {0} a b c.</p><p>Shared quote.</p></article>"
    rows = [(i, "http://a.example.org/x", page.format(i), "", "") for i in range(6)]
    rows += [(9, "http://b.example.org/", "<div class=z9>Follow us <i>here</i></div>", "", ""), (10, None, None, "", "")]
    pages = spark.createDataFrame(rows, PAGES)
    found = {row.page_id: row for row in extract_text(pages).collect()}
    assert found[3].text == "Story 3 a b c. Shared quote." and found[3].n_chars == 28
    assert found[9].text == "Follow us here" and found[10].text == ""
    plain = pages.filter("page_id < 6").selectExpr("page_id", "url", "replace(replace(html, '<article>', ''), '</article>', '') AS html")
    assert [row.host for row in host_templates(plain).collect()] == ["a.example.org"]
    assert extract_text(pages.limit(0)).count() == 0


def test_template_of_one_section_of_a_large_host(spark):
    """Made-up host: four of 40 pages share a block, marked as an advert on two; others quote a paragraph or copy an article."""
    story, notice = "<h1>Story {0}</h1><p>Text of {0}.</p><p>Shared quote.</p>", "<div{1}>Read <i>our</i> section.</div>"
    html = [(story + (notice if i < 4 else "")).format(i, " class=ad" * (i < 2)) for i in range(40)]
    html += [f"<h1>Copy</h1><div><p>One article.</p></div><div>Seen {i} times</div>" for i in range(5)]
    pages = spark.createDataFrame([(i, "http://a.example.org/x", source, "", "") for i, source in enumerate(html)], PAGES)
    found = [row.text for row in extract_text(pages).orderBy("page_id").collect()]
    assert found[:40] == [f"Story {i} Text of {i}. Shared quote." for i in range(40)]
    assert found[40:] == [f"Copy One article. Seen {i} times" for i in range(5)]
    assert host_templates(pages).count() == 1


def test_archives_store_a_payload_once(spark, scratch):
    big = "é\r\n\r\nWARC/1.1\r\n" * 100
    rows = [(1, "http://a/\r\nX: y", big), (2, None, big), (3, "u", "small"), (4, "u", "small"), (5, "u", None), (2, None, big)]
    pages = spark.createDataFrame([(*row, None, None) for row in rows], PAGES)
    found = sorted(tuple(row)[:1] + tuple(row)[2:] for row in archive_pages(pages, f"{scratch}/warc").collect())
    digest = {text: hashlib.sha1(text.encode()).hexdigest() for text in (big, "small", "")}
    n = len(big.encode())
    assert found == [("1", "revisit", "2", n, digest[big]), ("2", "response", None, n, digest[big]), ("2", "response", None, n, digest[big]),
                     ("3", "response", None, 5, digest["small"]), ("4", "response", None, 5, digest["small"]), ("5", "response", None, 0, digest[""])]
    written = b"".join(gzip.decompress(path.read_bytes()) for path in Path(scratch, "warc").glob("*.gz"))
    assert written.count(big.encode()) == 2
    assert archive_pages(pages.limit(0), f"{scratch}/empty").count() == 0


def test_url_verdicts(spark):
    rules = (DomainRule("block", "net", "/"), DomainRule("allow", "example.net", "/en/"))
    cases = {
        "http://A.example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/de": ("example.net", "/de", "net/", "block"), "http://example.net": ("example.net", "", None, "allow"),
        "http://notexample.org/x/http://b.net/": ("notexample.org", "/x/http://b.net/", None, "allow"),
        "http://casino.example.org/": ("casino.example.org", "/", None, "block"),
        "http://casinoville.example.org/free": ("casinoville.example.org", "/free", None, "allow"),
        "http://free-pills.example.org/?ref=x": ("free-pills.example.org", "/", None, "block"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, None, None, "clash") for i, url in enumerate(cases)], PAGES)
    found = judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(row.host, row.path, row.rule, row.verdict) for row in found] == list(cases.values())
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_terms_count_in_the_whole_url(spark):
    cases = {
        "https://example.org/search?q=porn": (1, 0, "block"), "www.casino.com/slots": (1, 1, "block"),
        "http://example.org/#/casino": (1, 0, "block"), "free-pills.example.org/a": (0, 2, "block"),
        "http://example.org/go?to=http%3A%2F%2Fporn.example.com": (1, 0, "block"),
        "http://example.org/go?to=http%253A%252F%252Fporn.example.com": (1, 0, "block"),
        "http://example.org/free?click=1&track=2": (0, 1, "allow"), "http://example.org/?q=100%25": (0, 0, "allow"),
    }
    pages = spark.createDataFrame([(i, url, None, None, None) for i, url in enumerate(cases)], PAGES)
    found = judge_urls(pages, ()).orderBy("page_id").collect()
    assert [(row.strict_terms, row.soft_terms, row.verdict) for row in found] == list(cases.values())


def test_archives_of_large_pages_are_split(spark, scratch):
    """Made-up pages of two megabytes each, one of them twice."""
    large = [f"{at} " * 700_000 for at in range(3)]
    pages = spark.createDataFrame([(at, "http://a/", html, None, None) for at, html in enumerate([*large, large[0]])], PAGES).coalesce(1)
    captures = resolve_revisits(pages)
    write_archives(captures, f"{scratch}/warc", bytes_per_file=3 << 20)
    assert len(list(Path(scratch, "warc").glob("*.gz"))) == 2
    found = {row.record_id: (row.record_type, row.refers_to, row.payload_bytes) for row in read_archives(spark, f"{scratch}/warc").collect()}
    assert found == {"0": ("revisit", "3", 1_400_000), **{str(at): ("response", None, 1_400_000) for at in (1, 2, 3)}}


def test_random_urls_equal_brute_force(spark):
    """Made-up URLs around a few rules, parsed character by character."""
    rng = random.Random(6)
    rules = (DomainRule("block", "net", "/"), DomainRule("allow", "example.net", "/en/"), DomainRule("block", "example.com", "/de/"),
             DomainRule("allow", "org", "/fr/"), DomainRule("block", "a.org", "/"))
    pieces = ["://", "/", "?", "#", ".", "example", "Example", "net", "NET", "com", "org", "a", "en/", "de/", "fr/", "\n"]
    urls = [rng.choice(["", "http", "x"]) + rng.choice(["://", "://", "://", ""]) + "".join(rng.choice(pieces) for _ in range(rng.randint(0, 8)))
            for _ in range(3000)]

    def judge(url):
        _, found, rest = url.partition("://")
        end = min([at for at in map(rest.find, "/?#") if at >= 0], default=len(rest)) if found else 0
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0] if found else ""
        fits = [rule for rule in rules if path.startswith(rule.path) and ("." + host).endswith("." + rule.host)]
        best = max(fits, key=lambda rule: len(rule.name), default=None)
        return host, path, best and best.name, best.verdict if best else "allow"

    pages = spark.createDataFrame([(at, url, None, None, None) for at, url in enumerate(urls)], PAGES)
    found = judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(row.host, row.path, row.rule, row.verdict) for row in found] == list(map(judge, urls))
