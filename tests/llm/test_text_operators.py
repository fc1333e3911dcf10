"""Text operators against brute-force versions, on small made-up rows with odd ones among them."""

import base64
import bz2
import gzip
import hashlib
import lzma
import random
import zlib
from urllib.parse import quote

import pytest
import zstandard
from pyspark.sql import functions as F

from starload.llm import (
    benchmark_leaks, compression_rules, jaccard_join, main_text, quality_model, repeated_bytes, repeated_words, secret_scan, source_mixing,
    url_filter,
)

COLUMNS = "doc_id bigint, text string, source string, id string, size int, key int"


def documents(spark, texts, sources=None):
    """Documents with extra columns whose names clash with those used inside the operators."""
    rows = [(n, t, (sources or ["s"] * len(texts))[n], "x", 1, 2) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    passage, base = prose(1, 90), prose(2, 300)
    edited = base.split()
    edited[150] = "changed"
    copies = [base, base, " ".join(edited), base.upper()]
    return [None, "", " \n", "one", "one two", "One two", *copies, prose(3, 50) + " " + passage, passage + "\n" + prose(4, 50), "é " * 500, passage + " x " + passage, prose(5, 8000)]


def by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_similar_documents_match_all_pairs(spark, texts):
    sets = []
    for t in texts:
        words = (t or "").encode().lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert by_id(jaccard_join.join_similar(documents(spark, texts))) == {n: (len(s), g) for n, (s, g) in enumerate(zip(sets, group))}


def test_family_of_many_edits_matches_all_pairs(spark):
    base, rng, family = prose(6, 120).split(), random.Random(7), []
    for _ in range(60):
        words = list(base)
        for at in rng.sample(range(120), rng.randint(0, 6)):
            words[at] = rng.choice(["a", "b"])
        family.append(" ".join(words))
    got = by_id(jaccard_join.join_similar(documents(spark, family), percent=90))
    sets = [set(jaccard_join.shingle_set(t).tolist()) for t in family]
    reach = {n: n for n in range(60)}
    for _ in range(60):
        for i in range(60):
            reach[i] = min(reach[j] for j in range(60) if 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]))
    assert {n: c for n, (_, c) in got.items()} == reach


def test_repeated_words_match_a_scan_in_order(spark, texts):
    seen, want = set(), {}
    for n, t in enumerate(texts):
        words = (t or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        want[n] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    assert by_id(repeated_words.remove_repeated_words(documents(spark, texts))) == want


def test_repeated_bytes_match_counts_of_all_strings(spark, texts):
    counts, want = {}, {}
    data = [(t or "").encode() for t in texts]
    for d in data:
        for i in range(len(d) - 399):
            window = hashlib.blake2b(d[i : i + 400], digest_size=12).digest()
            counts[window] = counts.get(window, 0) + 1
    for n, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - 399):
            if counts[hashlib.blake2b(d[i : i + 400], digest_size=12).digest()] > 1:
                gone[i : i + 400] = b"\1" * 400
        runs = sum(bool(g) and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        want[n] = (len(d), sum(gone), runs, bytearray(b for b, g in zip(d, gone) if not g))
    assert by_id(repeated_bytes.remove_repeated_bytes(documents(spark, texts))) == want


def test_leaks_are_found_also_with_a_changed_word(spark):
    items = [prose(s, n) for s, n in ((20, 12), (21, 40), (22, 300))] + [None, "too short"]
    changed = items[1].split()
    changed[3] = "other"
    docs = documents(spark, [None, "", prose(30, 400) + " " + items[0] + " " + prose(31, 9), " ".join(changed).upper(), items[2], prose(32, 900)])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()}
    assert found == {(2, 0), (3, 1), (4, 2)}
    assert {r.doc_id for r in benchmark_leaks.remove_leaks(docs, benchmark).collect()} == {1, 5} | {0}


def test_leaks_edited_at_either_end_match_a_full_shingle_count():
    rng, items, copies = random.Random(8), [prose(1000 + n, 16 + n % 43) for n in range(300)], []
    for n, item in enumerate(items):
        words, edits = item.split(), rng.randint(1, 10)
        for at in range(edits):
            words[at if n % 3 == 0 else -1 - at if n % 3 == 1 else (at + 1) // 2 * (-1) ** at] = f"new{at}"
        copies.append(" ".join([prose(2000 + n, n % 50), *words, prose(3000 + n, 30)]))
    shingles = lambda text: {tuple(text.split()[i : i + 5]) for i in range(len(text.split()) - 4)}
    want = {n for n, item in enumerate(items) if len(shingles(item) & shingles(copies[n])) >= 0.8 * len(shingles(item))}
    found = {(text, key) for text, key, _ in benchmark_leaks.Items(list(enumerate(items)), {}).find(copies)}
    assert len(want) > 100 and found == {(n, n) for n in want}


def test_leaks_do_not_depend_on_order_or_blocks(spark, monkeypatch):
    common, own = prose(50, 30), [prose(60 + n, 14) for n in range(40)]
    items = [f"{own[n]} {common}" for n in range(40)]  # most of the weight lies in the beginnings, which no other item has
    docs = documents(spark, [*own, *items[::3], common, *(" ".join(i.split()[3:]) for i in items[1::3]), *(" ".join(i.split()[:30]) for i in items[2::3])])
    words = lambda text: text.split()
    shingles = lambda text: {tuple(words(text)[i : i + 5]) for i in range(len(words(text)) - 4)}
    holders = {}
    for item in items:
        for s in shingles(item):
            holders[s] = holders.get(s, 0) + 1
    weight = lambda found: sum(1 / holders[s] for s in found)
    want = {(d.doc_id, n) for d in docs.collect() for n, i in enumerate(items) if weight(shingles(i) & shingles(d.text)) >= 0.8 * weight(shingles(i)) - 1e-9}
    assert len(want) > len(items[::3])  # edited copies are among them
    for size in (2_000_000, 900):
        monkeypatch.setattr(benchmark_leaks, "CHARACTERS_AT_ONCE", size)
        for order in (1, -1):
            benchmark = spark.createDataFrame(list(enumerate(items))[::order], "item_id int, text string").coalesce(1)
            assert {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()} == want


def test_short_items_are_found_word_for_word():
    items = benchmark_leaks.Items(list(enumerate(["Who wrote Hamlet?", "what is the capital of France", "Why", None, "?", "who wrote hamlet"])), {})
    texts = ["They asked: who wrote\nHamlet, and when?", "who wrote", "Hamlet what is the capital of", "france", None, "What is the capital of France? Why!"]
    assert sorted(items.find(texts)) == [(0, 0, 1.0), (0, 5, 1.0), (5, 1, 1.0), (5, 2, 1.0)]


def test_secrets_in_layers_point_at_their_place():
    secret = "password=hunter2hunter2"  # made up for this test
    for wrap in (quote, lambda s: "".join(f"\\u{ord(c):04x}" for c in s), lambda s: base64.b64encode(gzip.compress(s.encode())).decode()):
        inner = quote(secret, safe="") if wrap is not quote else secret
        wrapped = wrap(inner).replace("=", "%3D") if wrap is quote else wrap(inner)
        _, spans = secret_scan.all_spans(f"see {wrapped} here")
        assert any(kind == "assign" and start >= 4 and end <= 4 + len(wrapped) for kind, start, end in spans), wrapped
    base, spans = secret_scan.all_spans('é token=abc: API-KEY secret : "abcdefgh" ' + "a" * 31 + " " + "0f" * 16)
    assert base == spans == [("assign", 21, 39), ("hex", 73, 105)]
    assert secret_scan.redact(secret + " ok") == "[assign removed] ok" and secret_scan.redact(None) is None


def test_secrets_in_wrapped_and_partly_binary_layers():
    secret = "password=hunter2hunter2"  # made up for this test
    noise = prose(9, 400)
    layers = {
        "wrapped": f"{noise[:50]} {secret} {noise}".encode(),
        "packed and wrapped": gzip.compress(f"{noise} {secret} {noise}".encode()),
        "padded": gzip.compress(b"name\0\0\0" + secret.encode() + b"\0" * 300),
        "UTF-16": f"{noise[:90]} é {secret}".encode("utf-16"),
        "big-endian": f"é {secret}".encode("utf-16-be"),
        "colours": f"\x1b[31m{secret}\x1b[0m".encode(),
        "invalid": b"\xff\xfe\xfd" + secret.encode() + b"\xe9",
    }
    for name, data in layers.items():
        for run in (base64.encodebytes(data).decode().strip(), base64.encodebytes(data).decode().strip().replace("\n", "\r\n  ")):
            assert any(kind == "assign" for kind, _, _ in secret_scan.all_spans(f"see\n{run}\n\nhere")[1]), name
            assert secret_scan.redact(f"see\n{run}\n\nhere").startswith("see\n"), name


def test_mix_reaches_targets_and_agrees_with_itself(spark):
    rng = random.Random(3)
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in range(400)]
    docs = documents(spark, [None if n % 50 == 0 else prose(n, rng.randint(1, 30)) for n in range(400)], sources)
    rows = source_mixing.mix_sources(docs).collect()
    assert rows == source_mixing.mix_sources(docs.repartition(7)).collect()
    assert abs(sum({sources[r.doc_id]: r.target for r in rows}.values()) - sum(r.size for r in rows)) < 1e-6 * sum(r.size for r in rows)
    for source in ("a", "b", "c", None):
        own = [r for r in rows if sources[r.doc_id] == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 30 and all(r.taken <= 3 * r.size for r in own)
        assert own[0].target <= 3 * own[0].source_size


def test_mix_reaches_targets_despite_long_documents(spark):
    rng = random.Random(4)
    sources = [rng.choice("abcd") for _ in range(300)]
    docs = documents(spark, ["w " * int(rng.paretovariate(0.8) * 5) for _ in range(300)], sources)
    rows = source_mixing.mix_sources(docs).collect()
    assert len(rows) == 300 and all(p == sorted(p) and all(0 <= x <= 1 for x in p) for p in (r.positions for r in rows))
    for source in "abcd":
        own = [r for r in rows if sources[r.doc_id] == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.01 * own[0].target and all(r.taken <= 3 * r.size for r in own)


def test_url_rules_and_learned_words(spark):
    urls = ["http://a.example.org/es/1", "https://EXAMPLE.org/en/12?q", "http://x.com/de/", "http://x.com", None, "nothing", "http://notorg/x"]
    urls += ["http://cheap-pills.net/a", "http://cheap-pills.net/b", "http://cheappills.net/c"] + [f"http://garden{n}.net/en/" for n in range(30)]
    got = by_id(url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")))
    assert got[0][:4] == ("a.example.org", "/es/1", "example.org/es/", "block") and got[1][:4] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert got[2][2:4] == ("com/de/", "block") and got[3][:3] == ("x.com", "", None) and got[4][:3] == got[5][:3] == ("", "", None)
    assert got[6][2] is None and got[9][3] == "block" and got[12][3] == "allow"


def test_known_words_stay_whole_and_others_split():
    model = url_filter.UrlModel(6, (500, 500), (100, 100))
    words = {"casino": (1, 9), "cas": (9, 9), "ino": (9, 9)}
    assert model.split("casino", words, is_word=True) == ["casino"]
    assert model.split("casino", words) == ["cas", "ino"]
    assert model.split("mycasinohall", {**words, "my": (9, 0), "hall": (9, 0), "mycasinohall": (1, 0)}) == ["my", "casino", "hall"]
    long = "abcdefgh" * 5
    assert long in url_filter.pieces_of(long) and model.split(long, {long: (3, 0)}, is_word=True) == [long]


def test_labelled_urls_teach_words_that_no_list_holds(spark):
    urls = [(n, f"http://{'zorb' if n % 2 else 'garden'}-{n}.net/{'x' * 40 if n % 2 else 'y'}", bool(n % 2) if n < 40 else None) for n in range(50)]
    urls += [(50, "http://zorbgarden.net/", None), (51, "http://zorbzorb.com/" + "x" * 40, None), (52, None, None), (52, None, True)]
    pages = spark.createDataFrame(urls, "page_id int, url string, known boolean")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, label_column="known").collect()}
    assert [got[n] for n in (46, 47, 48, 49, 51)] == ["allow", "block", "allow", "block", "block"]


def test_rare_url_words_count_among_many(spark):
    letters = "bcdfghjklmnpqrtv"
    many = "/".join(a + b + c + d for a in letters for b in letters for c in letters for d in letters[:13])
    urls = [f"http://a.net/{many}", f"http://b.net/{many}", "http://warez.biz"]
    got = by_id(url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")))
    assert [got[n][3] for n in range(3)] == ["allow", "allow", "block"]


def test_main_text_leaves_out_everything_around_the_article():
    article = "<h1>A &amp; B</h1><p>First,  one\n of many, many words here.<p>Second &eacute;, with <a href=x>a link</a>.</p>"
    page = f"<html><head><title>t</title></head><body><nav><a>menu</a></nav><div class='sidebar'><p>Buy, buy, buy</p></div><div id=main>{article}</div>"
    page += "<div class=comments><p>Nice, nice, nice</p></div><form>Name</form><script>if (a<b) {}</script><footer>foot</footer>"
    assert main_text.main_text(page) == "A & B\nFirst, one of many, many words here.\nSecond é, with a link."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p") == ""


def test_main_text_keeps_all_of_the_article():
    body = "<div><p>First, one of many, many words here.</p><p>Second, with more, and more.</p></div>"
    around = f"<h1>Title</h1><p>Short.</p>{body}<blockquote>Said.</blockquote><pre>x = 1</pre>"
    lines = ["Title", "Short.", "First, one of many, many words here.", "Second, with more, and more.", "Said.", "x = 1"]
    links = "<ul><li><a href=a>Source one</a></li><li><a href=b>Source two</a></li></ul>"
    for tag in ("article", "main"):
        page = f"<body><nav>menu</nav><{tag}>{around}{links}</{tag}><footer>foot</footer></body>"
        assert main_text.main_text(page).split("\n") == [*lines, "Source one", "Source two"]
    assert main_text.main_text(f"<body><nav>menu</nav><div>{around}</div></body>").split("\n") == lines
    assert main_text.main_text(f"<div>{body[5:-6]}{links}</div>").split("\n") == [*lines[2:4], "Source one", "Source two"]


@pytest.mark.parametrize("part, text", [
    ('<h2 id="search">Search</h2>', "Search"),
    ('<section id="related-work"><p>Others wrote of it.</p></section>', "Others wrote of it."),
    ('<p class="notice-period">One month.</p>', "One month."),
    ("<p>Let <math><mi>x</mi><annotation>\\x</annotation></math> be.</p>", "Let x be."),
    ("<p title=it's>Its own.</p><p>What's next.</p>", "Its own.\nWhat's next."),
    ('<p title="a > b">Greater.</p>', "Greater."),
    ('<div class="share">Send it on</div><ul class="related"><li>More</li></ul>', ""),
])
def test_names_inside_an_article_do_not_cost_its_text(part, text):
    page = f"<body><div class='comment-list'><p>Nice, nice.</p></div><article><p>First, one of many words.</p>{part}<p>Last.</p></article></body>"
    assert main_text.main_text(page) == "\n".join(["First, one of many words.", *([text] if text else []), "Last."])


def test_very_long_and_unclosed_tags():
    assert main_text.main_text("<p>Some, text.</p><p " + 'a="b" ' * 50_000) == "Some, text."


def test_quality_rules_counts_and_bands(spark):
    texts = [None, "a b", prose(1, 400), "same words again and again here " * 60, "x y\nx y\n\n" + prose(2, 40) + " #$", prose(2, 40)]
    got = by_id(compression_rules.score_quality_rules(documents(spark, texts)))
    assert got[0][:7] == (0, 0, 0, 0, 0, True, False) and got[1][0] == 2 and got[1][5]
    assert got[2][4:7] == (0, False, True) and got[3][4:7] == (360, True, False)
    assert got[4][2:4] == (2, 1)
    assert [r.doc_id for r in compression_rules.keep_good_texts(documents(spark, texts)).orderBy("doc_id").collect()] == [2, 4, 5]


def test_encoded_data_is_rejected_and_prose_of_all_scripts_kept():
    rng, press = random.Random(5), zstandard.ZstdCompressor(level=compression_rules.LEVEL)
    kept = lambda text: compression_rules.judge(text, press)[compression_rules.VERDICT]
    scripts = [[chr(first + rng.randrange(span)) for _ in range(n)] for first, span, n in (
        (0x4E00, 20000, 1500), (0xAC00, 11000, 800), (0x430, 32, 32), (0x905, 57, 57), (0x61, 26, 26),
    )]  # made-up text in Chinese, Korean, Cyrillic, Devanagari and Latin letters
    for size in (1000, 1500, 4096, 8000, 12000, 30000):
        encoded = base64.encodebytes(rng.randbytes(size)).decode()[:size]
        assert not kept(encoded), size
        for letters in scripts:
            words = ("".join(rng.choices(letters, [1 / (k + 3) for k in range(len(letters))], k=rng.randint(2, 9))) for _ in range(size))
            text = " ".join(words).encode()[:size].decode(errors="ignore")
            assert kept(text), (size, letters[0])
            assert size < 12000 or not kept(text[:4000] + "\n" + base64.encodebytes(rng.randbytes(30000)).decode())


def test_end_of_a_text_is_judged_too():
    press = zstandard.ZstdCompressor(level=compression_rules.LEVEL)
    text = prose(8, 2000)[:4096] + base64.b64encode(random.Random(8).randbytes(4500)).decode()
    assert len(text) == 10_096 and not compression_rules.judge(text, press)[compression_rules.VERDICT]
    assert compression_rules.judge(prose(8, 3000)[:10_096], press)[compression_rules.VERDICT]


def test_quality_model_separates_held_out_texts(spark):
    texts = [prose(n, 60) if n % 2 else " ".join(w + "###" for w in prose(n, 40).split()) for n in range(200)] + [None, ""]
    labels = spark.createDataFrame([(n, n % 2) for n in range(200)], "doc_id bigint, quality int")
    rows = [r for r in quality_model.score_quality(documents(spark, texts), labels).collect()]
    held = [r for r in rows if r.held_out and r.doc_id < 200]
    assert len(rows) == 202 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == r.doc_id % 2 for r in held) >= 0.9 * len(held)


def test_quality_model_sees_the_middle_of_long_texts(spark):
    mark = " ".join(w + "###" for w in prose(0, 30).split())
    texts = [" ".join([prose(n, 900), prose(n, 40) if n % 2 else mark, prose(n + 500, 900)]) for n in range(160)]
    labels = spark.createDataFrame([(n, n % 2) for n in range(160)], "doc_id bigint, quality int")
    held = [r for r in quality_model.score_quality(documents(spark, texts), labels).collect() if r.held_out]
    good, bad = ([r.score for r in held if r.doc_id % 2 == k] for k in (1, 0))
    assert sum(g > b for g in good for b in bad) >= 0.95 * len(good) * len(bad) > 0


def test_empty_tables(spark):
    docs = documents(spark, [])
    labels, items = spark.createDataFrame([], "doc_id bigint, quality int"), spark.createDataFrame([], "item_id int, text string")
    pages = spark.createDataFrame([], "page_id int, url string, html string")
    for df in (
        jaccard_join.join_similar(docs), repeated_words.remove_repeated_words(docs), repeated_bytes.remove_repeated_bytes(docs),
        benchmark_leaks.find_leaks(docs, items), secret_scan.scan_secrets(docs), source_mixing.mix_sources(docs), url_filter.judge_urls(pages),
        main_text.extract_main_text(pages), compression_rules.score_quality_rules(docs), quality_model.score_quality(docs, labels),
    ):
        assert df.count() == 0


def test_repeated_rows_stay(spark, texts):
    docs = documents(spark, texts[:10])
    twice = docs.union(docs)
    for operator in (jaccard_join.join_similar, repeated_words.remove_repeated_words, source_mixing.mix_sources, secret_scan.scan_secrets):
        assert operator(twice).groupBy("doc_id").count().agg(F.min("count"), F.max("count")).first() == (2, 2)


def test_repeated_rows_keep_their_text(spark, texts):
    docs = documents(spark, texts)
    want = sorted(2 * [tuple(r) for r in repeated_words.remove_repeated_words(docs).collect()])
    for twice in (docs.union(docs), docs.union(docs).coalesce(1)):
        assert sorted(tuple(r) for r in repeated_words.remove_repeated_words(twice).collect()) == want


def test_compressed_runs_that_grow_or_repeat_end(monkeypatch):
    for pack in (gzip.compress, zlib.compress, bz2.compress, lzma.compress, zstandard.compress):
        assert b"".join(secret_scan.unpack(iter([pack(b"some text")]))) == b"some text"
        sizes = [len(x) for x in secret_scan.unpack(iter([pack(b"a" * 50_000_000)]))]
        assert sum(sizes) == 50_000_000 and max(sizes) <= secret_scan.PIECE
    turns = {b"\x1f\x8b" + b"a" * 10: b"BZh" + b"b" * 9, b"BZh" + b"b" * 9: b"\x1f\x8b" + b"a" * 10}  # made up: data that unpacks to itself in two steps
    monkeypatch.setattr(secret_scan, "unpack", lambda chunks: iter([turns[b"".join(chunks)]]))
    monkeypatch.setattr(secret_scan, "readable", lambda data: data.decode("latin-1"))
    assert list(secret_scan.from_base64(base64.b64encode(b"\x1f\x8b" + b"a" * 10).decode())) == ["\x1f\x8b" + "a" * 10]


def test_compressed_runs_are_searched_to_their_end(monkeypatch):
    secret = b" password=hunter2hunter2 "  # made up for this test
    packs = (gzip.compress, zlib.compress, bz2.compress, lzma.compress, zstandard.compress)
    found = lambda data: secret_scan.all_spans("see " + base64.b64encode(data).decode())[1]
    monkeypatch.setattr(secret_scan, "PIECE", 5000)
    monkeypatch.setattr(secret_scan, "OVERLAP", 100)
    for pack in packs:
        for data in (pack(b"one") + pack(secret), pack(b"one") + gzip.compress(b"two") + pack(secret), pack("é".encode() * 9999 + secret), pack(pack(b"x" * 4990 + secret + b"y" * 9000))):
            assert [kind for kind, start, _ in found(data) if start == 4] == ["assign"], pack
    assert found(gzip.compress(b"one" + secret + prose(1, 900).encode())[:-500])
