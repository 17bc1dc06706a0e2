"""Page texts, languages, personal data, encoding and packing."""

import hashlib
import math
import os
import re
import time
import zlib
from collections import defaultdict

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.conftest import data_dir
from thermalytics.llm import chunk_bpe, html_text, jobs, language, packing, personal_data

ODD_TEXTS = [None, "", " ", "a", "x" * 3000, " \n\t x  y z \x1c q\x85w é \u0301", "<|endoftext|> a<|startoftext|>b",
             "ΑΣ Σ ΑΣ. İI", "don't we'LL " * 300, "日本語 テキスト" * 90, "1234567 " * 300, " " * 2000, "a", "a"]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en", "other") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, key string")


PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header><a href=/>Home</a></header><nav><ul><li><a href=/a>A</a><li><a href=/b>B</a></ul></nav>
<div class="cookie-notice">We use cookies and like to tell you so at length, every time.</div>
<article><h1>Head &amp; line</h1><p>First <b>paragraph</b> with  some
 text that goes on for a while, as articles do.<p>Second&nbsp;one, <a href=/x>linked</a>, unclosed and long enough too.
<ul><li>Item one<li>Item two</ul></article>
<div id="comments"><p>I disagree with all of this, and will explain why in a very long comment below the text.</p></div>
<aside>Related</aside><form><label>Mail</label></form><footer>&copy; site</footer></body></html>"""


def test_main_text_of_a_page():
    assert html_text.main_text(PAGE) == (
        "Head & line\nFirst paragraph with some text that goes on for a while, as articles do.\n"
        "Second one, linked, unclosed and long enough too.\nItem one\nItem two")


def test_nested_sections_are_kept_whole():
    """Sections of long and of short paragraphs, a headline and loose text, with and without an article element."""
    long, short = [f"{i} " + "long text " * 40 for i in range(6)], [f"{i} " + "short one " * 12 for i in range(6)]
    sections = "".join(f"<section>{''.join(f'<p>{p}</p>' for p in part)}</section>" for part in (long, short))
    inner = f"<h1>Headline</h1>{sections}loose words<p>{short[0]}</p>"
    expected = [" ".join(x.split()) for x in ["Headline", *long, *short, "loose words", short[0]]]
    links = "".join(f"<li><a href=/{i}>Topic {i}</a>" for i in range(8))
    for page in (f"<article>{inner}</article>", f"<div>{inner}</div>", inner, f"<main><div>{inner}</div></main>"):
        assert html_text.main_text(f"<body>{page}</body>").split("\n") == expected
        assert html_text.main_text(f"<body><nav>menu</nav><div>{page}</div></body>").split("\n") == expected
    for page in (f"<article>{inner}</article>", f"<div>{inner}</div>"):
        assert html_text.main_text(f"<body><ul>{links}</ul>{page}</body>").split("\n") == expected


def test_wrappers_around_the_page_are_kept():
    """Open heads, a form around everything and classes that only mention a part of the page."""
    text = "<h1>Headline</h1><p>" + "some words " * 30 + "</p><p>Short end</p>"
    expected = ["Headline", ("some words " * 30).strip(), "Short end"]
    talk = "<div id=comments>" + "<article class=comment><p>I disagree at length. </p></article>" * 40 + "</div>"
    side = "<div class=sidebar><p>About this site</p></div><form><label>Mail</label></form>"
    head = "<head><title>T</title><meta charset=utf-8><style>p{}</style>"
    pages = [f"{head}<body>{text}", f"{head}{text}", f"{head}</head><body><form action=x>{text}{side}</form>"]
    for name in ("content no-sidebar", "has-sidebar", "layout sidebar-right", "post comments-open", "header-fixed"):
        pages += [f"<body><div class='{name}'>{part}{side}</div>{talk}"
                  for part in (text, f"<article>{text}</article>", f"<main>{text}</main>")]
    for page in pages:
        assert html_text.main_text(page).split("\n") == expected, page
    assert html_text.main_text(f"{head}loose words").split("\n") == ["loose words"]
    aside = "<div id=sidebar>" + "<p>About this site at length</p>" * 40 + "</div>"
    assert html_text.main_text(f"<body><article>{text}</article>{aside}").split("\n") == expected
    teasers = "<div class=related>" + "<article><a href=/x>Another story</a> soon</article>" * 3 + "</div>"
    assert html_text.main_text(f"<body><div>{text}</div>{teasers}{talk}").split("\n") == expected


def test_parts_that_only_sound_like_page_furniture():
    """Ids that headings are linked by, and an article's own header; adverts, author boxes and replies go."""
    text = "some words about the matter at hand, " * 12
    page = f"""<body><div>Buy shoes <a href=/x>now</a></div><article><header><h1>Headline</h1><p>By <a href=/j>Jane</a></p></header>
        <p>{text}<h2 id="related-work">Related work</h2><p>{text}<h2 id="social-impact">Impact</h2>
        <section id="header-files"><p>{text}</section></article><div class="author-box"><p>{text}</div>
        <section class="replies"><p>{text}<p>{text}</section><div id="comments-list"><p>{text}</div></body>"""
    block = text.strip()
    assert html_text.main_text(page).split("\n") == ["Headline", block, "Related work", block, "Impact", block]


def brute_density(node):
    """Characters outside white space, tags, and both in links, counted anew for every node."""
    texts, tags, link_texts, link_tags = [], 0, [], 0
    stack = [(part, node.tag == "a") for part in node.parts]
    while stack:
        part, linked = stack.pop()
        if isinstance(part, str):
            texts.append(part)
            link_texts += [part] * linked
        elif not part.drop:
            tags, link_tags = tags + 1, link_tags + (part.tag == "a")
            stack += [(p, linked or part.tag == "a") for p in part.parts]
    return *(len("".join(t).replace(" ", "")) for t in (texts, link_texts)), tags, link_tags


def test_densities_of_stored_pages(spark, sf0001):
    for row in spark.read.parquet(os.path.join(sf0001, "pages.parquet")).collect():
        tree = html_text.Tree()
        tree.feed(row.html)
        html_text._measure(tree.nodes)
        for n in tree.nodes:
            if not n.drop:
                assert (n.chars, n.link_chars, n.tags, n.link_tags) == brute_density(n)
                below = sum(p.density for p in n.parts if not isinstance(p, str) and p.tag not in html_text.INLINE)
                assert math.isclose(n.total, below or n.density)


def test_pages_without_text(spark):
    pages = [None, "", "<", "<p", "</p>", "<nav>menu</nav>", "plain words", "<div>" * 3000 + "deep", "<p>a&am"]
    rows = spark.createDataFrame([(i, None, h) for i, h in enumerate(pages)], "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_main_text(rows).collect()}
    assert [found[i][0] for i in (0, 1, 5, 6, 7, 8)] == ["", "", "", "plain words", "deep", "a&am"]
    assert all(len(text) == n for text, n in found.values())
    assert html_text.extract_main_text(rows.where("false")).count() == 0


def test_stored_pages_give_their_articles(spark, sf0001):
    """The stored pages mark their articles, which the extraction does not look at."""
    for r in html_text.extract_main_text(spark.read.parquet(os.path.join(sf0001, "pages.parquet"))).join(
            spark.read.parquet(os.path.join(sf0001, "pages.parquet")).select("page_id", "html"), "page_id").collect():
        inner = re.search("(?s)<article>(.*?)</article>", r.html)[1]
        paragraphs = [p for p in re.split("</?(?:p|h1)>", inner) if re.sub("<[^>]*>", "", p).strip()]
        assert len(r.text.split("\n")) == len(paragraphs)


def test_languages_of_held_out_documents(spark, sf001):
    found = jobs.document_languages(spark, sf001)
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    rows = found.join(docs, "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    test = [r.lang_pred == r.lang for r in rows if r.held_out]
    assert sum(test) / len(test) > 0.95


def test_language_of_odd_texts(spark):
    docs = frame(spark, ["the cat sat on the mat", None, "", "123 ... !", "\U0001f600", "le chat"])
    profiles = language.language_profiles(docs.where("doc_id < 4"))
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, profiles).collect()}
    assert found == {0: "en", 1: "und", 2: "und", 3: "und", 4: "und", 5: "en"}
    assert {r.lang_pred for r in language.identify(docs, {}).collect()} == {"und"}
    assert language.language_profiles(docs.where("false")) == {}
    assert {r.doc_id for r in language.keep_identified(docs, profiles).collect()} == {0, 5}


def test_only_texts_in_known_languages_are_kept(spark):
    docs = frame(spark, ["the cat sat on the mat", "日本語のテキスト", "123 ... !", None, "the"])
    profiles = language.language_profiles(docs.where("doc_id = 0"))
    assert {r.doc_id for r in language.keep_identified(docs, profiles).collect()} == {0, 4}
    assert {r.doc_id for r in language.keep_identified(docs, {}).collect()} == {0, 1, 4}


def luhn(digits):
    back = [int(d) for d in reversed(digits)]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(back)) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[ -]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def plain_spans(text):
    found = sorted((m.start(), k, m.end()) for k, (pattern, valid) in enumerate(PLAIN.values())
                   for m in re.finditer(pattern, text or "") if valid(m[0]))
    return ",".join(f"{list(PLAIN)[k]}:{a}:{b}" for a, k, b in found)


# All addresses and numbers here are made up for the test.
PERSONAL = [None, "", "nothing", "é a.b@c.de_f@g.hi, x@y", "a@b.c.d@e.f g@h..i", "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.255",
            "4111 1111 1111 1111 4111-1111-1111-1112 " + "1" * 40, "+1 (974) 555-3436 +12 +(1", "+49 30 1234567 4111111111111111",
            "\U0001f600 a@b.cd \U0001f600 +1 974 555 3436", "9" * 20000, "a" * 20000, "a@b.co " * 500]


def test_strict_personal_data_is_found_like_by_plain_patterns(spark, sf001):
    stored = [r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("text rlike '[0-9]'").collect()]
    texts = PERSONAL + stored
    for r in personal_data.find_personal_data(frame(spark, texts)).collect():
        expected = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(expected.encode()).hexdigest(), texts[r.doc_id][:200]
        assert set(filter(None, expected.split(","))) <= set(r.spans.split(","))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [expected.count(k + ":") for k in PLAIN]


def test_looser_forms_need_support(spark):
    texts = ["Contact: jane at example dot org today", "phone: (415) 555-2671", "order 415 555 2671 shipped",
             "he sat at home dot", "Part no. 0123-456-7890"] * 20
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(frame(spark, texts)).collect()}
    assert found[0].startswith("email:9:") and found[1] == "phone:7:21"
    assert not found[2] and not found[3] and not found[4]


def test_masked_texts(spark):
    texts = ["mail a@b.cd or +1 (974) 555-3436!", "plain", None, "+4111111111111111 x"]
    found = {r.doc_id: r.text for r in personal_data.mask_personal_data(frame(spark, texts)).collect()}
    assert found == {0: "mail <EMAIL> or <PHONE>!", 1: "plain", 2: None, 3: "+<CARD> x"}
    assert personal_data.mask_personal_data(frame(spark, texts).where("false")).count() == 0


def test_encoding_equals_that_of_the_whole_text(spark, sf0001):
    file = jobs.tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()]
    for r in chunk_bpe.encode_documents(frame(spark, texts), file).collect():
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(chunk_bpe.pack(ids)).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())


def test_small_chunks_are_joined_again():
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file("word_bpe_49k.json"))
    texts = [t or "" for t in ODD_TEXTS] + ["shared passage of words, " * 9 + end for end in ("one", "two")]
    encoder = chunk_bpe.ChunkEncoder(tokenizer, mean=4)
    for _ in range(2):
        assert encoder.encode(texts) == [chunk_bpe.pack(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]


def test_packed_documents_hold_every_token_once(spark, sf0001):
    file = jobs.tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()]
    rows = packing.pack_documents(frame(spark, texts), file).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [p.piece for p in pieces] == list(range(-(-len(ids) // 1024)))
        assert all(p.length == 1024 for p in pieces[1:]) and sum(p.length for p in pieces) == len(ids)
        for p in pieces:
            assert p.ids_crc32 == zlib.crc32(chunk_bpe.pack(ids[p.start:p.start + p.length]))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert packing.pack_documents(frame(spark, texts).where("false"), file).count() == 0


def test_bins_are_completed_where_best_fit_is_not_enough():
    """Best fit needs a third bin for these; completing the largest first does not."""
    counts = {6: 1, 5: 1, 4: 1, 3: 1, 2: 1}
    assert packing.complete_bins(counts, 10).total() == 2
    worse = {44: 2, 24: 2, 22: 2, 21: 2, 17: 2, 8: 2, 6: 4}
    found = packing.complete_bins(worse, 100)
    assert found.total() <= packing.best_fit(worse, 100).total()
    used = defaultdict(int)
    for pattern, times in found.items():
        assert sum(pattern) <= 100
        for length in pattern:
            used[length] += times
    assert used == worse


def test_stored_tables_with_odd_rows(spark):
    docs = spark.read.parquet(os.path.join(data_dir(), "odd", "documents.parquet"))
    n = docs.count()
    assert personal_data.find_personal_data(docs).count() == n
    assert personal_data.mask_personal_data(docs).count() == n
    assert chunk_bpe.encode_documents(docs, jobs.tokenizer_file("word_bpe_49k.json")).count() == n
    assert packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json")).where(F.col("piece") == 0).count() == n


def test_masking_keeps_columns_of_any_name(spark):
    rows = [(1, "a@b.org or c@d.org", "s", "c", None)]  # made-up addresses
    table = spark.createDataFrame(rows, "doc_id long, text string, spans string, candidates string, row string")
    assert [tuple(r) for r in personal_data.mask_personal_data(table).collect()] == [(1, "<EMAIL> or <EMAIL>", "s", "c", None)]


def test_many_numbers_in_one_text_take_seconds(spark):
    numbers = "1.2.3.4 " * 100_000  # made-up addresses
    began = time.monotonic()
    found = personal_data.find_personal_data(spark.createDataFrame([(1, numbers)], "doc_id long, text string")).first()
    assert (found.n_ip, found.spans.count(",")) == (100_000, 99_999)
    assert time.monotonic() - began < 60
