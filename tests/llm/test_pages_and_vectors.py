"""Web pages and embeddings on small made-up tables."""

from __future__ import annotations

from glob import glob

import numpy as np

from monitrail.llm.page_text import main_text
from monitrail.llm.vector_dedup import vector_groups
from monitrail.session import checkpoint_dir


def test_main_text(spark):
    # Made-up pages.
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><div class='ad'>Buy</div>"
        "<article><h1>A &amp; B</h1><p>One <b>bold</b>\n  word<p>Two<form>Name</form><div class=comments>Nice!</div></article>"
        "<div>Other</div><footer>&copy;</footer></body></html>"
    )
    rows = [(1, "https://a.example/1", page), (2, "https://a.example/2", page.replace("Two", "Three")), (3, "not a url", None), (4, None, ""), (5, "https://b.example", "just &lt;text&gt;")]
    got = main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in got.collect()} == {
        1: "A & B\nOne bold word\nTwo", 2: "A & B\nOne bold word\nThree", 3: "", 4: "", 5: "just <text>",
    }


def test_main_text_takes_all_slots_of_an_article(spark):
    # Made-up pages.
    dated = "<body><div class=post><div class=post-date>May {0}</div><div class=text>A long story about the number {0}</div></div></body>"
    split = "<body><div class=content>The first half of story {0}</div><div class=more>and the second half of story {0}</div></body>"
    bare = "<body><div class=post-date>May {0}</div><div class=text>A long story about the number {0}</div></body>"
    rows = [(f"https://{h}.example/{i}", html.format(i)) for h, html in (("a", dated), ("b", split), ("c", bare)) for i in range(4)]
    got = {r["url"]: r["text"] for r in main_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    for i in range(4):
        assert got[f"https://a.example/{i}"] == got[f"https://c.example/{i}"] == f"May {i}\nA long story about the number {i}"
        assert got[f"https://b.example/{i}"] == f"The first half of story {i}\nand the second half of story {i}"


def test_main_text_leaves_out_what_a_template_repeats(spark):
    # Made-up pages of two templates, an odd one and copies of one page.
    one = "<body><div><p>Read us every day<p>Story {0}<p>All rights reserved</div></body>"
    two = "<body><div><p>Our recipes<p>Dish {0}</div><section>Enjoy {0}</section></body>"
    rows = [(i, "https://a.example", one.format(i)) for i in range(20)] + [(i, "https://a.example", two.format(i)) for i in range(20, 25)]
    rows += [(30, "https://a.example", "<body><div>Odd</div><div>page</div></body>")] + [(i, "https://b.example", one.format(1)) for i in range(40, 45)]
    got = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = {i: f"Story {i}" for i in range(20)} | {i: f"Dish {i}\nEnjoy {i}" for i in range(20, 25)} | {30: "Odd\npage"}
    assert got == want | {i: "Read us every day\nStory 1\nAll rights reserved" for i in range(40, 45)}


def test_main_text_keeps_whole_articles(spark):
    # Made-up recipe pages. Their headings are the same on every page, and some class names contain the name of a side part.
    recipe = "<h1>Dish {0}</h1><h2>Ingredients</h2><p>Item {0}</p><h2>Method</h2><p>Cook for {0} minutes</p>"
    layouts = {
        "a": f"<body><nav>Home</nav><article>{recipe}</article></body>",
        "b": f"<body><div class='content no-sidebar'>{recipe}</div><div class='sidebar'>Links</div></body>",
        "c": f"<body><article class='post comments-open'>{recipe}</article><div id=post-comments>Nice</div></body>",
        "d": "<body><header>Site</header><article><header>" + recipe.replace("</h1>", "</h1></header>") + "<footer>Tags</footer></article></body>",
        "e": f"<body><div>{recipe}<p>Read us every day</p></div><div class=siteFooter>Imprint</div></body>",
        "f": "<body><div class=post><div class=post-header>" + recipe.replace("</h1>", "</h1></div>") + "</div><div class=ad-box>Buy</div></body>",
    }
    rows = [(f"https://{host}.example/{i}", html.format(i), "x", "y") for host, html in layouts.items() for i in range(10)]
    got = main_text(spark.createDataFrame(rows, "url string, html string, template string, host string")).collect()
    want = {f"https://{host}.example/{i}": f"Dish {i}\nIngredients\nItem {i}\nMethod\nCook for {i} minutes" for host in layouts for i in range(10)}
    assert {r["url"]: r["text"] for r in got} == want
    assert {(r["template"], r["host"]) for r in got} == {("x", "y")}


def test_main_text_of_no_pages(spark):
    got = main_text(spark.createDataFrame([], "page_id long, url string, html string"))
    assert got.columns == ["page_id", "url", "text"] and got.isEmpty()


def test_vector_groups(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 20))
    rows = [(i, (centres[i % 6] + rng.normal(0, 0.25, 20)).tolist(), i % 2) for i in range(120)]
    rows += [(200, None, 1), (201, [0.0] * 20, 1), (202, [float("nan")] * 20, 1), (203, rows[0][1], None), (204, rows[0][1][:5], 0), (205, [None] * 20, 0)]
    got = {r["vec_id"]: r for r in vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows[:120]}
    near = {i: {j for j in units if j != i and i % 2 == j % 2 and units[i] @ units[j] >= 0.93} for i in units}
    assert sum(map(len, near.values())) > 100
    for i in got:
        assert got[i]["n_links"] == len(near.get(i, ()))
        reached, todo = {i}, [i]
        while todo:
            new = near.get(todo.pop(), set()) - reached
            reached |= new
            todo += new
        assert got[i]["component_id"] == min(reached) and got[i]["kept"] == (i == min(reached))


def test_vectors_of_a_large_label_are_packed_once(spark):
    # Made-up vectors, more than two chunks of one label.
    rng = np.random.default_rng(4)
    units = rng.normal(size=(900, 32))[rng.integers(0, 900, 4500)] + rng.normal(0, 0.2, (4500, 32))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    chunks = f"{checkpoint_dir(spark).removeprefix('file:')}/vector-chunks-*"
    before = set(glob(chunks))
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(units)], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r["n_links"] for r in vector_groups(df).collect()}
    assert [got[i] for i in range(4500)] == ((units @ units.T >= 0.93).sum(axis=1) - 1).tolist()
    (written,) = set(glob(chunks)) - before
    assert spark.read.parquet(written).selectExpr("sum(length(rows)) div 8").first()[0] == 4500
