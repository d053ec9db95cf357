from sitescope.llm.html_text import extract_text


def page(i, body):
    return (i, f"https://site.example.com/{i}", f"<!DOCTYPE html><html><head><title>T{i}</title><style>p{{}}</style><script>var t='</p>';</script></head><body>{body}</body></html>")


def test_cuts_furniture_and_keeps_the_article(spark):
    """Made-up pages: one box without a telling name repeats over the site and has to go by its entropy."""
    rows = [page(i, f"<nav><ul><li>Home</li></ul></nav><div class='x'>Buy now</div><div class='body'><h1>Title {i}</h1><p><b>First {i} &amp; more<br><p>Two\n  words {i}&eacute;</p></div><footer>&copy; us</footer>") for i in range(30)]
    rows += [(100, "https://other.example.com/a", "<body><header>Site</header><article><header><h1>Head</h1></header><p>Text <a href='#'>link</a>ed.<div class='comments'>Me too</div></article><p>Outside"), (101, None, None), (102, "no url", ""), (103, "x://y", "<p>" + "long " * 50_000)]
    found = {r.page_id: r for r in extract_text(spark.createDataFrame([(*r, "") for r in rows], "page_id long, url string, html string, text string")).collect()}
    assert len(found) == len(rows)
    for i in range(30):
        assert found[i].text == f"Title {i}\nFirst {i} & more\nTwo words {i}é"
    assert found[100].text == "Head\nText linked."
    assert found[101].text == found[102].text == "" and found[103].n_chars == 5 * 50_000 - 1


def test_class_names_of_the_whole_page(spark):
    """Made-up pages whose class names mention furniture that stands beside the text."""
    bodies = ["<body class='has-sidebar'><p>One", "<body><main class='no-sidebar'><p>Two</main>", "<body><article class='post category-social'><p>Three</article>", "<body class='sidebar'><div class='wide no-banner'><p>Four</div><div class='wide banner'>Buy"]
    found = extract_text(spark.createDataFrame([(i, f"https://s{i}.example.com/", b) for i, b in enumerate(bodies)], "page_id long, url string, html string")).collect()
    assert [r.text for r in sorted(found)] == ["One", "Two", "Three", "Four"]


def test_repeated_headings_do_not_take_real_text(spark):
    """Made-up sites: an article heading on every page, and many near copies with one title beside pages with their own."""
    title = lambda i: "Same" if i < 45 else f"Title {i}"
    rows = [page(i, f"<article><h1>{title(i)}</h1><h2>Summary</h2><p>Text {i}</p><div class='share-box'>Tell others</div></article>") for i in range(50)]
    rows += [(100 + i, f"https://plain.example.com/{i}", f"<body><div class='x'>Buy now</div><h1>{title(i)}</h1><p>Text {i}</p>") for i in range(50)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(50):
        assert found[i] == f"{title(i)}\nSummary\nText {i}"
    for i in range(45, 50):
        assert found[100 + i] == f"{title(i)}\nText {i}"


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
