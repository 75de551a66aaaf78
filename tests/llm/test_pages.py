"""Main text of pages in layouts that the model wasn't trained on word for word."""

from __future__ import annotations

import time

import pytest

from sparkfold.llm.pages import labelled_pages, main_text, page_blocks, train


@pytest.fixture(scope="module")
def model():
    return train(labelled_pages())


#: A made-up page.
PAGE = """<!DOCTYPE html><html><head><title>Site | Rivers</title><style>p {color: red}</style><script>var a = "<p>no</p>";</script></head>
<body><nav><a href="/">Home</a> <a href="/x">More</a></nav><div class="cookie-notice"><p>We use cookies on this site. Accept all of them now?</p></div>
<article><h1>Rivers &amp; lakes</h1><p>The  river rises\n in the hills &#8212; and it <b>runs</b> a long way down. It ends in the sea.</p>
<p>Second paragraph has some more words. It also has a second sentence.</p></article>
<aside class="sidebar"><h3>Popular</h3><a href="/y">Ten best rivers</a></aside><footer>&copy; 2020 Site</footer></body></html>"""


def test_only_the_article_is_left(spark, model):
    pages = spark.createDataFrame([(1, "u", PAGE, 1), (1, "u", PAGE, 1), (2, None, None, 2), (3, "v", "", 3), (None, "w", "<div><<p</ ><br></b>&bogus;&#0;", 4)],
                                  "page_id long, url string, html string, text int")
    found = main_text(pages, model).collect()
    text = "Rivers & lakes\nThe river rises in the hills — and it runs a long way down. It ends in the sea.\nSecond paragraph has some more words. It also has a second sentence."
    assert [r.text for r in found if r.page_id == 1] == [text, text]
    assert [r.text for r in found if r.page_id in (2, 3)] == ["", ""]
    assert len(found) == 5
    assert main_text(pages.limit(0), model).count() == 0


def test_blocks_of_held_out_pages(model):
    pages = labelled_pages(80, seed=9)
    right = [found == block.main for page in pages for found, block in zip(model.decode(page), page)]
    assert sum(right) > 0.98 * len(right)


def test_very_long_page(model):
    blocks = page_blocks("<article>" + "<p>Some words stand here.</p>" * 20_000 + "</article>")
    assert len(blocks) == 20_000 and all(model.decode(blocks))


#: Made-up pages in layouts of their own; "keep" marks what belongs to the article.
OTHER_PAGES = [
    """<body><div id="page"><h1>keep Rivers of the north</h1><p>keep The river rises in the hills. It ends in the sea.</p><p>keep Boats go up as far as the old mill.</p></div>
    <ol class="commentlist"><li>I have been there in spring. The water was very high.</li><li>Thank you for this. I learned a lot.</li></ol></body>""",
    """<body><article><h1>keep Bread without yeast</h1><p>keep Mix flour and water. Wait for a day.</p><p>keep Then bake it for an hour, until it is brown.</p></article>
    <section id="disqus_thread"><h3>Two readers wrote</h3><p>Mine came out flat. What did I do wrong?</p><p>Use warm water next time. That helped me.</p></section></body>""",
    """<body><div class="gdpr-banner"><p>We and our partners store data on your device. You can change your choice at any time.</p></div>
    <main><h1>keep A short walk</h1><p>keep Start at the church and follow the wall. Turn left at the gate.</p><p>keep The way back takes an hour.</p></main></body>""",
    """<body><div class="post-body"><h1>keep How clocks work</h1><p>keep A weight pulls on a wheel. The pendulum holds it back.</p>
    <div class="promo">Buy two clocks today and pay for one. This offer ends on Sunday.</div><p>keep So each swing lets one tooth pass.</p></div></body>""",
]


@pytest.mark.parametrize("page", OTHER_PAGES)
def test_comments_notices_and_adverts_go(model, page):
    blocks = page_blocks(page)
    assert [b.text for b, main in zip(blocks, model.decode(blocks)) if main] == [b.text for b in blocks if b.text.startswith("keep ")]


def test_cut_off_pages():
    assert [b.text for b in page_blocks('<p>One &amp; 2 < 3 <a href="x')] == ["One & 2 < 3"]
    assert [b.text for b in page_blocks("<![if IE]>One<![endif]><![<![ x>two<![CDATA[a]]>")] == ["Onetwo"]
    assert [b.text for b in page_blocks("<p>One</p>two" + "<a " * 100_000)] == ["One", "two"]


@pytest.mark.parametrize("part", ["<span>", "<div>", "<span></p>", "<b><p>", '<div class="a{i}">', "<td><i><p>", "<li><b></a>"])
def test_many_open_elements_take_linear_time(part):
    html = "".join(part.replace("{i}", str(i)) for i in range(100_000)) + "end"
    start = time.process_time()
    assert page_blocks(html)[-1].text == "end"
    assert time.process_time() - start < 20
