"""Chat turns, vectors and web pages against plain-Python versions. All contents are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

from pyspark.sql import functions as F

from aviolake.llm import chat_format, main_text, pivot_search

PARTS = ["<", "s", ">", "/", "[", "INST]", "</s>", "\\", "<<ROLE:", "|>", "|", "[/INST]", "a", "<<", "SYS>>", "é"]


def test_any_turn_reads_back():
    pick = random.Random(1)
    for _ in range(20_000):
        text = "".join(pick.choice(PARTS) for _ in range(pick.randint(0, 7)))
        role = pick.choice(["user", "assistant", "system", "tool", "", text])
        rendered = chat_format.render_turn(role, text) + chat_format.render_turn("user", text)
        assert chat_format.parse(rendered) == [(role, text), ("user", text)]
        marks = [*chat_format.MARKS["user"], *chat_format.MARKS.get(role, ("<<ROLE:", "|>", "<</ROLE>>"))]
        controls = {c for pair in chat_format.MARKS.values() for c in pair} | {"<<ROLE:", "|>", "<</ROLE>>"}
        assert sum(rendered.count(c) for c in controls) == len(marks)  # those of the grammar, none inside a text


def test_conversations_are_formatted_whole(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "SEGMENT_CHARS", 200)  # several segments for the long conversation
    turns = [(1, t, ("user", "assistant")[t % 2], f"text {t} [INST]") for t in range(300)]
    turns += [(2, None, None, None), (2, 0, "assistant", "x"), (2, 0, "assistant", "x"), (3, 0, "user", ""), (None, 1, "user", "u")]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").repartition(5)
    got = {r.conv_id: r for r in chat_format.read_back(chat_format.format_conversations(rows)).collect()}
    assert set(got) == {1, 2, 3, None}
    for conv, row in got.items():
        own = sorted(((-1 if t is None else t), r or "", x or "") for c, t, r, x in turns if c == conv)
        said = "".join(x for _, r, x in own if r == "assistant")
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(own), len(said), hashlib.sha256(said.encode()).hexdigest())
    assert chat_format.read_back(chat_format.format_conversations(rows.limit(0))).count() == 0


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "VECTOR_BLOCK", 150)
    monkeypatch.setattr(pivot_search, "QUERY_BLOCK", 7)
    pick = random.Random(3)
    vectors = [(i, [pick.gauss(0, 1) * (1 + i % 3) for _ in range(8)]) for i in range(400)]
    vectors += [(400, None), (401, [1.0, None] * 4), (402, [math.nan] * 8), (403, [math.inf] * 8), (404, [1.0, 2.0]), (405, vectors[3][1]), (420, vectors[3][1])]
    rows = spark.createDataFrame(vectors, "id long, e array<double>").select("id", pivot_search.quantised(F.col("e")).alias("v"))
    got = pivot_search.top_inner_products(rows, rows.where("id % 20 = 0"), k=5).collect()
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in vectors if v and all(x is not None and math.isfinite(x) for x in v)]
    expected = set()
    for q, a in whole:
        if q % 20 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), i) for i, b in whole if i != q and len(a) == len(b))
            expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def _page(body: str, extra: str = "") -> str:
    return (
        "<html><head><title>No</title></head><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>Cookies!</div>"
        f"<div class='post c12'><article><h1>A &amp; B</h1>{body}<script>var x='</p>';</script></article></div>"
        f"<div class='comments'>{extra}</div><form>Name <input></form><footer>&copy; us</footer></body></html>"
    )


def test_pages_follow_their_host(spark):
    thread = "".join(f"<p>I disagree strongly, number {i}, and at length.</p>" for i in range(50))
    pages = [(i, "https://a.example/x", _page(f"<p>First  <b>bold</b>\n text {i}<br>more<p>Second &lt;tag&gt;"), 0) for i in range(5)]
    pages += [(5, "https://A.example:8080/y", _page("<p>Tiny", thread), 0), (6, None, None, 0), (7, "b", "", 0), (8, "b", "plain  text", 0)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string, path int")
    got = main_text.with_main_text(rows, "text")
    texts = {r.page_id: r.text for r in got.collect()}
    assert texts[0] == "A & B\n\nFirst bold text 0 more\n\nSecond <tag>"
    assert texts[5] == "A & B\n\nTiny"
    assert (texts[6], texts[7], texts[8]) == ("", "", "plain text")
    assert got.columns == [*rows.columns, "text"]
    joined = main_text.with_main_text(rows, "text", max_broadcast_chars=-1)  # as for very many hosts
    assert {r.page_id: r.text for r in joined.collect()} == texts and joined.columns == got.columns
    assert main_text.with_main_text(rows.limit(0), "text").count() == 0


def _own_text(page: str) -> str:
    return main_text.extract(page, main_text.article_path(page))


def test_names_of_wrappers_do_not_hide_the_article():
    story = "<p>A long first paragraph of the story.</p><p>And a second one.</p>"
    for start, end in (
        ('<body class="single has-sidebar"><div>', "</div></body>"),
        ('<body><article class="post category-social">', "</article></body>"),
        ('<body><div class="content-with-sidebar">', "</div></body>"),
    ):
        page = f"<html>{start}{story}{end}</html>"
        assert _own_text(page) == "A long first paragraph of the story.\n\nAnd a second one."
    page = f"<body><article>{story}<div class=comments><p>Nice!</p></div></article><div class=sidebar>Other</div></body>"
    assert _own_text(page) == "A long first paragraph of the story.\n\nAnd a second one."


def test_pages_that_leave_their_head_open_or_sit_in_one_form():
    story = "<p>A long first paragraph of the story.</p><p>And a second one.</p>"
    said = "A long first paragraph of the story.\n\nAnd a second one."
    assert _own_text(f"<html><head><title>No</title><meta charset=utf-8><body><div>{story}</div></body></html>") == said
    assert _own_text(f"<head><title>No</title><style>p {{}}</style><div class=post>{story}</div>") == said
    search = "<div class=search><label>Find</label><input name=q></div>"
    assert _own_text(f"<body><form id=aspnet action=/><nav>Menu</nav><div class=post>{story}</div></form></body>") == said
    assert _own_text(f"<body><form>{search}</form><div class=post>{story}<form>Your name <input></form></div></body>") == said


def test_a_block_beside_the_article_is_left_out(spark):
    letter = "<div class=box><p>Get our stories by mail every single morning, free of charge.</p></div>"
    page = "<html><body><div class=top><a href=/>Home</a></div><div class=text><p>{}</p></div>{}</body></html>"
    told = [f"Story number {i} goes on for quite a while and then it ends. " * (6 if i else 1) for i in range(9)]  # the first page alone would not tell
    rows = spark.createDataFrame([(i, "https://c.example/", page.format(t, letter)) for i, t in enumerate(told)], "page_id int, url string, html string")
    assert [r.text for r in main_text.with_main_text(rows, "text").orderBy("page_id").collect()] == [t.strip() for t in told]


def test_title_and_lead_around_the_inner_container_are_kept():
    inner = "<div class=entry-content><p>" + "The body of the story. " * 20 + "</p></div>"
    links = "<div class=more><a href=/1>Another story</a> <a href=/2>One more story</a></div>"
    for tag in ("article", "main", "div"):
        text = _own_text(f"<body><{tag}><h1>Title</h1><p>Lead</p>{inner}</{tag}>{links}</body>")
        assert text.startswith("Title\n\nLead\n\nThe body of the story.") and "Another" not in text
