"""Main text of made-up pages, with and without an element that marks it."""

from lakeshop.llm import page_text


def page(k, article="article", extra=""):
    body = "".join(f"<p>Sentence {k} &amp; {j} of the <b>long</b> text goes on\n and on.</p>" for j in range(6))
    text = f"Title {k} " + " ".join(f"Sentence {k} & {j} of the long text goes on and on." for j in range(6))
    return (f"<html><head><title>x</title><style>p{{}}</style><script>a='</p>'</script></head><body><nav><ul><li><a href='/'>Home</a></li>"
            f"<li><a href=/b>News</a></ul></nav><!-- <p>no</p> --><div class=\"ad\">Buy this now.</div><{article}><h1>Title {k}</h1>{body}{extra}"
            f"</{article}><footer>&copy; site</footer></body></html>"), text


def test_reads_main_text(spark):
    rows = [(k, f"u{k}", page(k)[0]) for k in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    model = page_text.train(pages)
    odd = [(*page(1), 1), (*page(2, "div"), 2), (None, "", 3), ("", "", 4), ("<p>unclosed <b>x", None, 5),
           (page(6, extra="<div class='comments'><p>I liked it a lot, thank you.</p></div><form>Your name</form>")[0], page(6)[1], 6),
           (page(7, extra="<p>" + "very long text. " * 20_000 + "</p>")[0], page(7)[1] + " " + ("very long text. " * 20_000).strip(), 7)]
    got = {r.page_id: r.text for r in page_text.extract(
        spark.createDataFrame([(k, "u", h) for h, _, k in odd], "page_id long, url string, html string"), model).collect()}
    for _, want, k in odd:
        assert want is None or got[k] == want, k


def test_without_labelled_pages(spark):
    pages = spark.createDataFrame([(1, "<div>Some text</div><nav>menu</nav>")], "page_id long, html string")
    assert page_text.extract(pages, page_text.train(pages)).first().text == "Some text"
    assert page_text.extract(pages.limit(0), page_text.train(pages.limit(0))).count() == 0
