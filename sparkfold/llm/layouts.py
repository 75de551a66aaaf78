"""Labelled page layouts to train the main-text model on.

Each layout is a page's skeleton.  Elements with the attribute ``main`` hold
the page's main text, but for those inside them with ``rest``.  ``{s}``, ``{m}``
and ``{l}`` stand for a few words, a sentence and a paragraph.
"""

LAYOUTS = [
    # news page with a semantic article
    """<head><title>{m}</title></head><body><nav><ul><li><a>{s}</a></li><li><a>{s}</a></li><li><a>{s}</a></li></ul></nav>
    <div class="ad">{m}</div><article main><h1>{m}</h1><p>{l}</p><p>{l}</p><p>{m}</p><p>{s}</p><p>{l}</p></article><footer>&copy; {s} &middot; {m}</footer></body>""",
    # blog with a sidebar and reader comments
    """<head><title>{s}</title></head><body><header><a>{s}</a><p>{m}</p></header><main><article main><h1>{m}</h1><p>{l}</p><h2>{s}</h2><p>{l}</p><ul><li>{m}</li><li>{m}</li></ul>
    <section class="comments" rest><h3>{s}</h3><div class="comment"><p>{m}</p></div><div class="comment"><p>{l}</p></div></section></article></main>
    <aside class="sidebar"><h3>{s}</h3><ul><li><a>{s}</a></li><li><a>{m}</a></li></ul></aside><footer><p>{m}</p></footer></body>""",
    # no semantic elements: names of classes tell
    """<head><title>{m}</title></head><body><div id="header"><a>{s}</a><a>{s}</a></div><div id="menu"><a>{s}</a><a>{s}</a><a>{s}</a></div>
    <div id="content" main><h1>{m}</h1><p>{l}</p><p>{l}</p><blockquote>{m}</blockquote><p>{l}</p></div><div id="sidebar"><p>{m}</p><a>{s}</a></div><div id="footer">{m}</div></body>""",
    # cookie notice, sign-up form and related links
    """<head><title>{s}</title></head><body><div class="cookie-notice"><p>{l}</p><button>{s}</button></div><header><nav><a>{s}</a><a>{s}</a></nav></header>
    <main main><h1>{s}</h1><p>{l}</p><form rest><label>{m}</label><button>{s}</button></form><p>{l}</p><p>{l}</p><div class="related" rest><h4>{s}</h4><a>{m}</a><a>{m}</a></div></main>
    <footer><a>{s}</a><a>{s}</a><p>{m}</p></footer></body>""",
    # layout table
    """<head><title>{m}</title></head><body><table><tr><td class="nav"><a>{s}</a><a>{s}</a><a>{s}</a></td><td main><h1>{m}</h1><p>{l}</p><p>{l}</p><p>{l}</p></td>
    <td class="banner"><p>{m}</p></td></tr></table><p class="copyright">&copy; {m}</p></body>""",
    # plain text in blocks without any names
    """<head><title>{s}</title></head><body><div><a>{s}</a><a>{s}</a><a>{s}</a><a>{s}</a></div><div main><h1>{m}</h1><div>{l}</div><div>{l}</div><div>{l}</div></div><div><a>{s}</a> {s}</div></body>""",
    # post with advert inside, share links and comments after it
    """<head><title>{m}</title></head><body><header class="site-header"><h2>{s}</h2></header><div class="post" main><h1>{m}</h1><p>{l}</p><div class="advert" rest>{m}</div><p>{l}</p><p>{m}</p>
    <div class="share" rest><a>{s}</a><a>{s}</a></div></div><div id="comments"><h3>{s}</h3><p>{l}</p><p>{m}</p><p>{l}</p><form><p>{m}</p></form></div><footer>{m}</footer></body>""",
    # article with a figure, a data table and a subscription notice
    """<head><title>{m}</title></head><body><nav><a>{s}</a><a>{s}</a></nav><div class="notice"><p>{m}</p></div><article main><header><h1>{m}</h1></header><p>{l}</p><figure><figcaption>{m}</figcaption></figure>
    <table><tr><td>{s}</td><td>{s}</td></tr><tr><td>{s}</td><td>{s}</td></tr></table><p>{l}</p><pre>{m}</pre></article><aside><p>{l}</p></aside><div class="popup newsletter"><p>{m}</p></div><footer><ul><li>{s}</li><li>{s}</li></ul></footer></body>""",
    # theme with many wrappers, names on all of them, and a list of comments
    """<head><title>{m}</title></head><body><div class="site with-sidebar"><header class="masthead" role="banner"><h1>{s}</h1><p>{m}</p></header><div class="site-content"><div class="entry" main>
    <header class="entry-header"><h1>{m}</h1></header><div class="entry-content"><p>{l}</p><h3>{s}</h3><p>{l}</p><ol><li>{m}</li><li>{m}</li></ol><p>{l}</p></div></div>
    <ol class="comment-list"><li><p>{l}</p></li><li><p>{m}</p><ol><li><p>{l}</p></li></ol></li></ol></div><div class="widget"><h3>{s}</h3><p>{l}</p></div></div><footer>{m}</footer></body>""",
    # comments in a section, answers inside one another
    """<head><title>{m}</title></head><body><div class="navbar"><a>{s}</a><a>{s}</a></div><section class="story" main><h1>{m}</h1><p>{l}</p><p>{l}</p><p>{l}</p></section>
    <section id="discussion"><h2>{s}</h2><div><p>{l}</p><div><p>{l}</p></div></div><div><p>{l}</p></div><p>{l}</p></section><div class="colophon"><p>{m}</p></div></body>""",
    # consent text and adverts as long as the article, before and within it
    """<head><title>{m}</title></head><body><div class="consent"><p>{l}</p><p>{l}</p><button>{s}</button></div><div class="sponsor">{l}</div><div main><h1>{m}</h1><p>{l}</p><div class="promo" rest><p>{l}</p></div><p>{l}</p>
    <p>{l}</p></div><div class="promo">{l}</div><div class="popular"><h3>{s}</h3><p>{m}</p></div></body>""",
    # notice without paragraphs, bare text as article
    """<head><title>{s}</title></head><body><div class="cookie-banner">{l}</div><div class="breadcrumb"><a>{s}</a> {s}</div><div class="text" main><h2>{m}</h2>{l}<br>{l}<div>{l}</div></div>
    <div class="pagination"><a>{s}</a><a>{s}</a></div><div class="privacy">{l}</div></body>""",
    # page with hardly any markup
    """<head><title>{m}</title></head><body><div main><h1>{m}</h1><p>{l}</p><p>{l}</p><p>{m}</p><p>{l}</p></div><hr><p><a>{s}</a> <a>{s}</a></p></body>""",
    # questions and answers in a list of terms, search form above
    """<head><title>{s}</title></head><body><form class="search"><label>{s}</label><select><option>{s}</option><option>{s}</option></select><button>{s}</button></form><main main><h1>{m}</h1><dl><dt>{m}</dt><dd>{l}</dd><dt>{m}</dt><dd>{l}</dd></dl></main>
    <div class="newsletter"><h3>{s}</h3><p>{l}</p><form><label>{s}</label></form></div><div role="contentinfo">{m}</div></body>""",
    # short article among long other parts
    """<head><title>{m}</title></head><body><nav><ul><li><a>{s}</a></li><li><a>{s}</a></li></ul></nav><article main><h1>{s}</h1><p>{m}</p></article><section class="related"><h2>{s}</h2><p>{l}</p><p>{l}</p></section>
    <section class="comments"><h2>{s}</h2><article><p>{l}</p></article><article><p>{l}</p></article></section><footer><p>{l}</p></footer></body>""",
    # article with a pull quote, tables and a note; adverts between its paragraphs
    """<head><title>{m}</title></head><body><div class="top"><a>{s}</a></div><article class="post" main><h1>{m}</h1><p>{l}</p><aside class="ad" rest>{m}</aside><blockquote><p>{m}</p></blockquote><p>{l}</p>
    <div><table><tr><th>{s}</th><td>{m}</td></tr><tr><th>{s}</th><td>{s}</td></tr></table></div><div class="social" rest><ul><li><a>{s}</a></li><li>{s}</li></ul></div><p>{l}</p></article><div class="footer"><p>{l}</p><p>{s}</p></div></body>""",
]
