"""Page texts, nearest neighbours, quality and packing."""

import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickvault.llm import extraction, jobs, neighbours, packing, quality

PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Title &amp; more</h1><p>First <b>bold</b>
 words of a paragraph that is long enough.<p>Second&nbsp;paragraph<br>with a break.</article>
<div id="comments"><p>A reader's comment that is quite long, too.</p></div><footer>&copy; all</footer></body></html>"""


def test_article_text_of_a_page():
    assert extraction.main_text(PAGE) == ("Title & more\n\nFirst bold words of a paragraph that is long enough."
                                          "\n\nSecond paragraph with a break.")


def test_all_sections_of_an_article():
    menu = "".join(f'<li><a href="/{i}">Another page {i}</a></li>' for i in range(9))
    sections = [[f"Part {k}", *(f"{k}.{i} " + "some words " * size for i in range(4))] for k, size in enumerate((36, 36, 12))]
    body = "".join(f"<h2>{title}</h2><section>{''.join(f'<p>{t}</p>' for t in texts)}</section>" for title, *texts in sections)
    found = extraction.main_text(f"<body><ul>{menu}</ul><div>{body}</div><div><a href='/'>Home</a></div></body>")
    assert found.split("\n\n") == [text.strip() for section in sections for text in section]


@pytest.mark.parametrize("opening, closing", [
    ('<body class="has-sidebar">', "</body>"), ('<body><form id="aspnetForm"><input type="hidden"><select><option>One</select>', "</form></body>"),
    ('<body><div class="with-nav"><main id="no-sidebar">', "</main></div></body>")])
def test_wrappers_of_a_whole_page_are_no_asides(opening, closing):
    text = "A paragraph of the article that is long enough to be its text. " * 3
    page = f'{opening}<div class="sidebar">Beside it</div><p>{text}</p><p>{text}</p><button>Send</button>{closing}'
    assert extraction.main_text(page) == f"{text.strip()}\n\n{text.strip()}"


@pytest.mark.parametrize("page, text", [(None, ""), ("", ""), ("plain words", "plain words"), ("<p>", ""), ("<!-- open", ""),
                                        ("<div>" * 5000 + "deep", "deep")])
def test_odd_pages(page, text):
    assert extraction.main_text(page) == text


WORDS = "Some plain words of an article that go on for a while, so that they make a paragraph. "
ARTICLE = "".join(f"<p>{n} {WORDS * 2}</p>" for n in range(3))


def paragraphs(page):
    return [text.split()[0] for text in extraction.main_text(page).split("\n\n")]


def test_notices_and_comments_are_no_text():
    """A notice in a plain block, and comments that are longer than the article."""
    notice = "<div>This site stores cookies on your device to remember your choices; if you go on reading you accept that it does so. More of it.</div>"
    comments = "".join(f"<p>Reader {n} {WORDS}</p>" for n in range(20))
    for article in (f"<article>{ARTICLE}</article>", f"<div><h1>0</h1>{ARTICLE}</div>"):
        page = f'<body>{notice}{article}<section id="comments">{comments}</section></body>'
        assert set(paragraphs(page)) == {"0", "1", "2"}


def test_all_of_an_article_stays():
    links = "".join(f'<li><a href="/{n}">{n}</a></li>' for n in (3, 4))
    page = f'<body><article>{ARTICLE}<ul>{links}</ul><div class="legal-analysis"><p>5 {WORDS}</p></div></article></body>'
    assert paragraphs(page) == ["0", "1", "2", "3", "4", "5"]


def test_density_chooses_between_articles(monkeypatch):
    teaser = "<article><h2>Other</h2><p>Teaser</p></article>"
    page = f"<body>{teaser}<article>{ARTICLE}</article>{teaser}</body>"
    assert paragraphs(page) == ["0", "1", "2"]
    monkeypatch.setattr(extraction, "density", lambda *counts: 0.0)
    assert paragraphs(page) == ["Other", "Teaser"]


def test_stray_quotes_end_no_tag():
    assert extraction.main_text("""<p title="a" b">One</p><p it's>Two</p><p title='>'>Three</p>""") == "One\n\nTwo\n\nThree"
    for tag in ("<b it's>", '<b a=">" ', "<b "):
        begun = time.monotonic()
        extraction.main_text("<p>" + tag * 80_000)
        assert time.monotonic() - begun < 10


def test_page_rows_keep_their_number(spark, odd):
    found = jobs.page_texts(spark, odd)
    assert found.count() == jobs.read(spark, odd, "pages").count()
    assert found.filter(F.length("text") != F.col("n_chars")).count() == 0


def test_nearest_rows_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.standard_normal(16).tolist() for i in range(400)}
    vectors |= {400 + i: vectors[0] for i in range(9)}  # ties
    odd_rows = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0]), (None, vectors[1])]
    table = spark.createDataFrame([*vectors.items(), *odd_rows, (0, vectors[0])], "vec_id long, embedding array<double>")
    found = {}
    for row in neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(row.query_id, {})[row.rank] = (row.vec_id, row.score)
    ids = np.array(sorted(vectors))
    points = neighbours.unit(np.array([vectors[i] for i in ids]))
    hits = 0
    assert set(found) == {i for i in vectors if i % 50 == 0}
    for query, near in found.items():
        score = points @ points[query]
        order = [int(i) for i in ids[np.lexsort((ids, -np.round(score, 12)))] if i != query][:5]
        assert sorted(near) == [1, 2, 3, 4, 5]
        assert all(abs(score[i] - s) < 1e-9 for i, s in near.values())
        hits += len({i for i, _ in near.values()} & set(order))
    assert hits >= 0.9 * 5 * len(found)
    assert [found[0][k][0] for k in range(1, 6)] == [400, 401, 402, 403, 404]
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_most_neighbours_are_found_though_not_every_list_is_read(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((300, 32))
    points = neighbours.unit(np.repeat(centres, 40, axis=0) + 1.2 * rng.standard_normal((12_000, 32)))
    table = spark.createDataFrame([*enumerate(points.tolist())], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0, probe_share=0.5, min_probes=8).toPandas()
    score = points[::50] @ points.T
    score[np.arange(240), np.arange(0, 12_000, 50)] = -1
    best = np.argsort(-score, axis=1)[:, :5]
    hits = sum(len(set(own["vec_id"]) & set(best[query // 50])) for query, own in found.groupby("query_id"))
    assert len(found) == 1200 and hits >= 0.9 * 1200
    assert np.allclose(found["score"], score[found["query_id"] // 50, found["vec_id"]], atol=1e-12)


def test_quality_tells_good_from_bad(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = jobs.document_quality(spark, folder).join(jobs.read(spark, folder, "labels").select("doc_id", "quality"), "doc_id")
    kept = {r.quality: r.share for r in found.groupBy("quality").agg(F.avg((F.col("score") >= 0.5).cast("int")).alias("share")).collect()}
    assert kept[1] >= 0.99 and kept[0] <= 0.05


def test_quality_without_labels_keeps_everything(spark, odd):
    documents = jobs.read(spark, odd, "documents")
    model = quality.fit_quality(documents, jobs.read(spark, odd, "labels").limit(0))
    assert quality.good_documents(documents, model).count() == documents.count()


def test_plan_places_every_piece_once_without_gaps():
    rng = random.Random(4)
    counts = {n: rng.randint(1, 30) for n in rng.sample(range(1, 101), 40)} | {100: 5}
    placed, fill = {}, {}
    for length, rank, count, sequence, offset in packing.plan_sequences(counts, 100).tolist():
        for i in range(count):
            placed.setdefault(length, []).append(rank + i)
            fill.setdefault(sequence + i, []).append((offset, length))
    assert {n: sorted(r) for n, r in placed.items()} == {n: list(range(c)) for n, c in counts.items()}
    for pieces in fill.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 100
    assert len(fill) <= 1.05 * sum(n * c for n, c in counts.items()) / 100 + 1
    assert len(packing.plan_sequences({}, 100)) == 0


def test_very_long_white_space_is_encoded():
    encoding = packing.tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert packing.token_ids(encoding, "a" + " " * 2_000_000 + "b") == encoding.encode("a") + encoding.encode(" ") * 1_999_999 + encoding.encode(" b")


def test_pieces_give_back_the_tokens(spark):
    folder = os.environ["TOKENIZER_DIR"]
    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = {1: "Hello  world, it's 12 o'clock", 2: None, 3: "", 4: "añb ß\n\n\t x" * 900, 5: "a <|endoftext|> b", 6: "日本語 🙂 "}
    table = spark.createDataFrame([*texts.items(), (None, "no id")], "doc_id long, text string")
    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    pieces = packing.token_pieces(table, path).collect()
    for doc_id, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.piece)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert ids == [*exact.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(p.length == 2048 for p in own[1:]) and [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
    packed = packing.pack(spark.createDataFrame(pieces, "doc_id long, piece int, start long, length long, ids binary"))
    assert packed.count() == len(pieces)
    assert packing.pack(packing.token_pieces(table.limit(0), path)).count() == 0
