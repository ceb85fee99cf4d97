import pytest

from airshed.llm import page_text
from airshed.llm.page_tree import FURNITURE, PageTree

from .texts import prose


def extracted(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    return {r["page_id"]: r["text"] for r in page_text.extract(pages).collect()}


@pytest.mark.parametrize("html, text", [
    ("<article><h1>A &amp; B</h1><p>one\n two<br>three<p><b>four</b>, five</article><footer>no</footer>", "A & B\none two three\nfour, five"),
    ("<script>var t='</p>';</script><style>p{}</style><!-- <p>no</p> --><p>yes", "yes"),
    ("<main><header>Title</header><p>x</p><form>no<p>no</form><div class='ad'>no</div><section id=comments>no</section></main><p>no", "Title\nx"),
    ("<article class=ad-hoc><h2 id=market-share>Market</h2><section id='social-impact'><p class=menu-prices>x</section><div class='box share'>no</div></article>", "Market\nx"),
    ("<h2 id=market-share>Market</h2><section id=social-impact>x</section><div id=site-menu>no</div><section class=related-posts>no</section>", "Market\nx"),
    ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", "a\nb\nc\nd"),
    ("1 < 2 and <p title='>'>3 &gt; 2</p> &#x41;&eacute;", "1 < 2 and\n3 > 2\nAé"),
    ("", ""),
    ("<p>", ""),
])
def test_blocks(html, text):
    assert "\n".join(t for _, part, t in PageTree(html).blocks if part != FURNITURE) == text


def test_unmarked_furniture_goes_by_what_the_site_repeats(spark):
    """No element declares its part here, so only the pages' differences can tell the article."""
    rows = [(k, "https://site.example/p", f"<div class=top>Home News About</div><div class=body><p>{prose(k, 30)}</p><p>{prose(k + 50, 20)}</p></div>"
             f"<div class=bottom>All rights reserved</div>", "clash") for k in range(20)]
    assert extracted(spark, rows) == {k: f"{prose(k, 30)}\n{prose(k + 50, 20)}" for k in range(20)}


def test_copied_pages_and_shared_paragraphs_keep_their_text(spark):
    """Half of the pages are copies, two share a paragraph, and a notice stands among the paragraphs of all."""
    body = lambda k: [prose(100 * k + n, 20) for n in range(4)] + [prose(9_000 if k in (3, 4) else 100 * k + 5, 20)]
    page = lambda k: "<div class=top>Home News</div><div class=body>" + "".join(f"<p>{t}</p>" for t in [*body(k), "All rights reserved"]) + "</div>"
    which = [*range(50), *[7] * 40, *range(10)]
    rows = [(n, "https://site.example/p", page(k), None) for n, k in enumerate(which)]
    assert extracted(spark, rows) == {n: "\n".join(body(k)) for n, k in enumerate(which)}


@pytest.mark.parametrize("n_pages", [2, 6, 22, 26])
def test_plain_paragraphs_stay_whatever_the_number_of_pages(spark, n_pages):
    rows = [(k, "https://site.example/p", f"<p>{prose(k, 30)}</p>", None) for k in range(n_pages)]
    assert extracted(spark, rows) == {k: prose(k, 30) for k in range(n_pages)}


def test_odd_pages(spark):
    rows = [(0, None, None, None), (1, "no address", "", ""), (2, "http://a.example", "<article>same</article>", None),
            (2, "http://a.example", "<article>same</article>", None), (3, "http://b.example", "plain " * 50_000, None)]
    assert extracted(spark, rows) == {0: "", 1: "", 2: "same", 3: ("plain " * 50_000).strip()}
    assert extracted(spark, []) == {}
