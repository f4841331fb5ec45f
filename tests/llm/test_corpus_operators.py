"""Each corpus operator against a brute-force version, an exact round trip or held-out accuracy, on small odd rows.

All texts, credentials and pages here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallgrass.llm import (
    components, decontamination, fuzzy_hash, html_extraction, near_duplicates, packing, quality, secrets, sharding, token_counts, url_filter,
)

WORDS = [f"w{i}" for i in range(40)] + ["É", "Äpfel", "The", "of"]
SCHEMA = "doc_id long, text string, n_words string, score string, shard string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    """Long, short, empty, null, wordless, repeated and slightly changed texts; repeated and missing ids."""
    base = prose(1, 300)
    near = base.replace("w7 ", "w8 ", 1)
    return [(1, base), (2, base), (2, base), (3, near), (4, prose(2, 120)), (5, prose(3, 3)), (6, ""), (7, None), (None, "..."),
            (None, base + " tail"), (8, prose(4, 6000)), (9, "..."), (9, prose(5, 50)), (10, prose(2, 115) + " x y z w v")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    """The rows with extra columns whose names clash with those that operators add."""
    return spark.createDataFrame([(*row, "a", "b", "c") for row in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_benchmark_passages_equal_brute_force(spark, documents, rows):
    item_rows = [(1, " ".join(rows[0][1].split()[20:45])), (2, "W1, É"), (3, None), (4, "?!"), (5, prose(2, 12)), (5, prose(99, 30)), (None, prose(3, 3))]
    items = spark.createDataFrame(item_rows, "item_id long, text string")
    found = decontamination.find_test_passages(spark, documents, items)
    assert found.columns == ["doc_id", "text", "score", "shard", "n_words", "phrases", "near"]
    expected = []
    for doc_id, text in rows:
        words, hits = words_of(text), set()
        for item_id, item in item_rows:
            sought = words_of(item)
            for first in range(max(1, len(sought) - 9) if sought else 0):
                window = sought[first:first + 10]
                hits |= {(str(item_id), at, len(window)) for at in range(len(words) - len(window) + 1) if words[at:at + len(window)] == window}
        expected.append((str(doc_id), len(words), sorted(hits)))
    got = [(str(r.doc_id), r.n_words, sorted({(str(m.item_id), m.start, m.length) for m in r.phrases or []})) for r in found.collect()]
    assert sorted(got) == sorted(expected)


def test_a_passage_with_a_swapped_word_pair_is_near(spark):
    words = [f"rare{i}" for i in range(10)]
    swapped = [*words[:4], words[5], words[4], *words[6:]]
    documents = spark.createDataFrame([(1, " ".join(swapped)), (2, " ".join(words))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = {r.doc_id: (len(r.phrases), len(r.near)) for r in decontamination.find_test_passages(spark, documents, items).collect()}
    assert found == {1: (0, 1), 2: (1, 0)}


@pytest.mark.parametrize("block", [512, 2])
def test_near_duplicates_equal_brute_force(spark, documents, rows, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    sets = []
    for _, text in rows:
        words = words_of(text)
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else {text or ""})
    n = len(rows)
    linked = [[i != j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) for j in range(n)] for i in range(n)]
    root = list(range(n))
    for _ in range(n):
        root = [min([root[i], *[root[j] for j in range(n) if linked[i][j]]]) for i in range(n)]
    least = {r: min((rows[i][0] for i in range(n) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    expected = sorted((str(rows[i][0]), str(least[root[i]]), sum(linked[i])) for i in range(n))
    found = near_duplicates.near_duplicates(spark, documents).collect()
    assert sorted((str(r.doc_id), str(r.class_id), r.n_links) for r in found) == expected
    kept = near_duplicates.keep_one(spark, documents)
    assert kept.columns == documents.columns
    assert kept.count() == len(set(root))


def test_prefixes_shorten_until_the_recall_is_met():
    assert near_duplicates.prefix_length(0.8, 24, 0.99999) == 4
    assert near_duplicates.prefix_length(0.8, 24, 0.9, longest=8) == 8
    assert near_duplicates.prefix_length(0.1, 1, 0.99) == 1
    # Close copies keep long prefixes; pairs near the threshold shorten them.
    assert near_duplicates.prefix_length(0.8, 24, 0.99999, seen=[(0.97, 1000)]) == 6
    assert near_duplicates.prefix_length(0.8, 24, 0.99999, seen=[(0.97, 1000), (0.8, 500)]) == 4


def test_texts_just_above_the_threshold_are_found(spark):
    """Pairs with similarities of 0.8 to 0.83 among close copies, against the similarity of their sets."""
    rng, rows, similar = random.Random(11), [], set()
    for i in range(600):
        words = [f"v{rng.randrange(10**6)}" for _ in range(200)]
        changed = list(words)
        for at in rng.sample(range(10, 190, 5), 4 if i % 2 else 1):
            changed[at] = "changed"
        a, b = ({tuple(w[j:j + 5]) for j in range(196)} for w in (words, changed))
        assert len(a & b) >= 0.8 * len(a | b)
        similar |= {2 * i, 2 * i + 1}
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(changed))]
    found = near_duplicates.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.n_links == 1 and r.class_id == r.doc_id // 2 * 2} == similar


@pytest.mark.parametrize("hub_share", [0.001, 0.3, 2])
def test_components_do_not_depend_on_which_nodes_are_hubs(spark, hub_share, monkeypatch):
    monkeypatch.setattr(components, "HUB_SHARE", hub_share)
    edges = [(0, i) for i in range(1, 50)] + [(i, 99) for i in range(60, 99)] + [(70, 200), (200, 201)]
    found = {(r.node, r.root) for r in components.components(spark, spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {(i, 0) for i in range(50)} | {(i, 60) for i in [*range(60, 100), 200, 201]}


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    found = components.components(spark, spark.createDataFrame(chain, "a long, b long")).collect()
    assert {(r.node, r.root) for r in found} == {(i, 1) for i in range(1, 61)} | {(i, 100) for i in range(100, 140)}


def test_secrets_of_each_kind():
    body = "Zq9" * 10  # made up, as is the rest
    token = f"ghp_{body}{secrets._checksum(body)}"
    text = f"É PassWord = 'hunter22' api_key:short AKIA{'A1' * 8} {'0af' * 8} {token} ghp_{body}000000"
    found = [(s.kind, text[s.start:s.end]) for s in secrets.find_secrets(text, secrets._automaton())]
    assert found == [("assign", "PassWord = 'hunter22"), ("access", "AKIA" + "A1" * 8), ("hex", "0af" * 8), ("checked", token)]


def test_secrets_are_masked_and_other_rows_kept(spark, documents, nothing):
    leaky = documents.withColumn("text", F.when(F.col("doc_id") == 5, "x token=abcdef1 y").otherwise(F.col("text")))
    before, after = ({str(r) for r in df.where("doc_id <> 5 or doc_id is null").collect()} for df in (leaky, secrets.mask_secrets(leaky)))
    assert before == after
    assert secrets.mask_secrets(leaky).where("doc_id = 5").first().text == "x [secret] y"
    assert secrets.with_secrets(nothing).count() == 0


def test_packing_is_an_exact_round_trip(spark, documents, rows, nothing):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    ranks = packing.read_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    pieces = packing.pack(spark, documents, ranks, length=256).toPandas().sort_values(["sequence_id", "offset"])
    ids = [np.frombuffer(blob, "<u2") for blob in pieces.ids]
    ends = pieces.sequence_id * 256 + pieces.offset + [len(i) for i in ids]
    assert list(pieces.sequence_id * 256 + pieces.offset) == [0, *ends[:-1]]
    texts, open_text = [], []
    for doc_id, part, start, total in zip(pieces.doc_id, ids, pieces.start, pieces.doc_tokens, strict=True):
        assert start == len(open_text)
        open_text += part.tolist()
        if len(open_text) == total:
            texts.append((str(None if np.isnan(doc_id) else int(doc_id)), open_text))
            open_text = []
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    expected = [(str(i), [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in rows]
    assert sorted(texts) == sorted(expected)
    assert packing.pack(spark, nothing, ranks).count() == 0


def test_token_ids_of_very_long_runs_equal_the_tokenizer_file():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    encoding = packing.load_encoding(packing.read_ranks(f"{folder}/byte_bpe_50k.tiktoken"))
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    blank, mark = " \n" * 600_000, packing.END_OF_TEXT
    for text in (blank, f"a{blank}", f"a {blank} b{blank}\tc", f"{blank}{mark}{blank} {mark}", " " * 100_000 + "x", "a" * 300_000, "\x1c" * 100_001 + "x"):
        assert packing.encode(encoding, text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_a_text_said_many_times_stays_near_itself_on_the_curve(spark):
    ranks = packing.read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    rows = [(i, " " + prose(i, 80)) for i in range(60)]
    documents = spark.createDataFrame([*rows, (100, rows[7][1] * 40)], "doc_id long, text string")
    order = [r.doc_id for r in packing.tokenized(spark, documents, ranks, 1).orderBy("curve").collect()]
    assert abs(order.index(7) - order.index(100)) == 1


def test_hilbert_keys_visit_every_cell_by_single_steps():
    cells = np.array(np.meshgrid(*[np.arange(8)] * 3)).reshape(3, -1).T
    keys = packing.hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_shards_hold_every_record_once_without_gaps(spark, documents, nothing):
    written = sharding.shuffle_into_shards(spark, documents, "doc_id", F.octet_length("text"), 4, bucket_bytes=2000)
    rows = written.toPandas()
    kept = [c for c in documents.columns if c != "shard"]
    assert sorted(map(str, written.select(*kept).collect())) == sorted(map(str, documents.select(*kept).collect()))
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in rows.groupby("shard").slot)
    more = spark.range(2000).select(sharding.shard_of(F.col("id"), 4).alias("a"), sharding.shard_of(F.col("id"), 5).alias("b")).toPandas()
    assert ((more.a == more.b) | (more.b == 4)).all() and 300 < (more.b == 4).sum() < 500
    assert sharding.shuffle_into_shards(spark, nothing, "doc_id", F.octet_length("text"), 4).count() == 0


def test_columns_of_any_name_are_kept(spark, documents):
    names = ["places", "_places", "matches", "of", "bucket", "_bucket", "place", "before"]
    named = documents.drop("n_words", "shard").withColumns({name: F.lit(name) for name in names})
    items = spark.createDataFrame([(2, "W1, É")], "item_id long, text string")
    for found in (decontamination.find_test_passages(spark, named, items),
                  sharding.shuffle_into_shards(spark, named, "doc_id", F.octet_length("text"), 3)):
        assert found.select(*names).distinct().collect() == [tuple(names)]


def test_quality_separates_held_out_documents(spark, nothing):
    rng = random.Random(5)
    texts = [(i, prose(i, 150) if i % 3 else " | ".join([rng.choice(WORDS)] * 150)) for i in range(400)] + [(400, ""), (401, None)]
    documents = spark.createDataFrame(texts, "doc_id long, text string").withColumn("score", F.lit("old"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, quality int")
    scored = quality.with_quality(documents, quality.fit(documents, labels)).where(quality.held_out(F.col("doc_id")) | (F.col("doc_id") >= 400)).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert all((r.score >= 0.3) == (r.doc_id % 3 > 0) for r in scored if r.doc_id < 400)
    assert {r.doc_id for r in scored if r.doc_id < 400} == {i for i in range(400) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert (quality.fit(documents, labels, max_bytes=0).mean == 0).all()  # no text fits
    untrained = quality.fit(nothing, labels.limit(0))
    assert quality.with_quality(documents, untrained).where("score <> 0.5").count() == 0


def test_urls_are_judged_by_the_longest_rule_and_else_by_the_models(spark):
    urls = [f"http://good{i % 7}.org/a/{i}?q" for i in range(200)] + [f"http://bad{i % 7}.net/casino/{i}" for i in range(200)]
    urls += ["HTTP://A.ORG/b", "http://good.com/a/7", "http://bad.com/casino/9", None, "no-url", "http://xnet/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(1))
    rules = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "ok.net", "/fine")]
    found = {r.url: r for r in url_filter.judge_urls(spark, pages, rules).collect()}
    assert (found["HTTP://A.ORG/b"].host, found["HTTP://A.ORG/b"].path, found["HTTP://A.ORG/b"].rule) == ("a.org", "/b", "org/")
    longest = url_filter.judge_urls(spark, spark.createDataFrame([("http://sub.ok.net/fine/1",), ("http://ok.net/",)], "url string"), rules).collect()
    assert sorted((r.rule, r.verdict) for r in longest) == [("net/", "block"), ("ok.net/fine", "allow")]
    assert [found[u].verdict for u in ("http://good.com/a/7", "http://bad.com/casino/9")] == ["allow", "block"]
    assert found[None].host == found["no-url"].path == "" and found["http://xnet/"].rule is None
    assert {r.verdict for r in url_filter.judge_urls(spark, pages, []).collect()} == {"allow"}


def test_urls_that_differ_only_in_their_query_are_told_apart(spark):
    urls = [f"http://a{i % 7}.{end}/index.php?topic={topic}{i}" for i in range(200) for end, topic in (("org", "science"), ("net", "casino"))]
    urls += ["http://a.com/index.php?topic=science7", "http://a.com/index.php?topic=casino7", "topic=science", "topic=casino"]
    rules = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "net", "/")]
    found = {r.url: r.verdict for r in url_filter.judge_urls(spark, spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()}
    assert [found[u] for u in urls[-4:]] == ["allow", "block", "allow", "block"]


@pytest.mark.parametrize("local_runs", [1 << 20, 500, 0])
def test_url_models_equal_exact_counts(spark, local_runs, monkeypatch):
    """Likelihoods from counted strings, however few of the counts fit into memory. The URLs are made up."""
    monkeypatch.setattr(url_filter, "LOCAL_RUNS", local_runs)
    monkeypatch.setattr(url_filter, "PENDING", 3000)
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdeéfgh/-." if i % 2 else "ghijklmno/-1", k=rng.randint(0, 60))) for i in range(400)] + ["x" * 5000, ""]
    rows = [(text, bool(i % 2)) for i, text in enumerate(texts)]
    counts = url_filter.count_runs(spark, spark.createDataFrame(rows[:300], "text string, accepted boolean").repartition(3))
    found = url_filter.with_ratio(spark, spark.createDataFrame(rows, "text string, accepted boolean").repartition(2), counts).collect()
    seen, order = [{}, {}], url_filter.ORDER

    def padded(text):
        return bytes(order) + re.sub(rb"[0-9]", b"0", text.encode())

    for text, accepted in rows[:300]:
        data = padded(text)
        for i in range(order, len(data)):
            for k in range(order + 1):
                for run in ((k, data[i - k:i]), (k, data[i - k:i + 1])):
                    seen[accepted][run] = seen[accepted].get(run, 0) + 1
    for row in found:
        data, ratio = padded(row.text), 0.0
        for i in range(order, len(data)):
            chance = [1 / 256, 1 / 256]
            for k in range(order + 1):
                chance = [(side.get((k, data[i - k:i + 1]), 0) + url_filter.PRIOR * p) / (side.get((k, data[i - k:i]), 0) + url_filter.PRIOR)
                          for side, p in zip(seen, chance, strict=True)]
            ratio += np.log(chance[1]) - np.log(chance[0])
        assert row.ratio == pytest.approx(ratio / max(1, len(data) - order), abs=1e-9)
    assert len(found) == len(rows)


@pytest.mark.parametrize(("width", "separator"), [(2, 9), (2, 50256), (2, 0x0A0A), (4, 9), (4, 100257)])
def test_token_counts_of_files_in_many_splits(spark, scratch_dir, width, separator):
    rng = np.random.default_rng(width + separator)
    expected = {}
    for name, ends in (("a.bin", True), ("b.bin", False), ("c.bin", True)):
        sizes = [0, *rng.integers(0, 60, 60).tolist(), 0, 0, 3000, 1]
        # Tokens made of the separator's own bytes and of line ends, so that its bytes also stand across tokens.
        near = [0, 10, 2570, separator >> 8, (separator & 255) << 8, *range(100, 400)]
        tokens = [t for size in sizes for t in [*rng.choice([t for t in near if t != separator], size).tolist(), separator]]
        np.array(tokens if ends else tokens[:-1], f"<u{width}").tofile(f"{scratch_dir}/{name}")
        starts = np.cumsum([0, *[size + 1 for size in sizes[:-1]]]).tolist()
        expected[name] = [(i, start, size, ends or i < len(sizes) - 1) for i, (start, size) in enumerate(zip(starts, sizes, strict=True))]
    open(f"{scratch_dir}/empty.bin", "w").close()
    whole = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert token_counts.separator_chunks(spark, scratch_dir, separator, width).select("path", "split").distinct().count() > 20
        found = token_counts.count_tokens(spark, scratch_dir, separator, width).orderBy("file", "document").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", whole)
    assert {name: [(r.document, r.start, r.n_tokens, r.complete) for r in found if r.file == name] for name in expected} == expected
    assert len(found) == sum(map(len, expected.values()))


@pytest.mark.parametrize("tokens", [[0xBBEF, 0x41BF, 7, 9], [9, 0xBBEF, 0xBF, 9], [0xBBEF, 0x09BF, 0x0900, 9, 5]])
@pytest.mark.parametrize("separator", [9, 0xBBEF, 0x41BF])
def test_token_files_may_begin_like_a_byte_order_mark(spark, scratch_dir, tokens, separator):
    np.array(tokens, "<u2").tofile(f"{scratch_dir}/a.bin")
    ends = [i for i, t in enumerate(tokens) if t == separator]
    ends += [len(tokens)] if tokens[-1] != separator else []
    expected = [end - start for start, end in zip([0, *[e + 1 for e in ends]], ends, strict=False)]
    found = token_counts.count_tokens(spark, scratch_dir, separator).orderBy("document").collect()
    assert [r.n_tokens for r in found] == expected


def test_a_token_file_that_ends_inside_a_token_is_an_error(spark, scratch_dir):
    with open(f"{scratch_dir}/a.bin", "wb") as file:
        file.write(b"abcde")
    with pytest.raises(Exception, match="ends inside a token"):
        token_counts.count_tokens(spark, scratch_dir, 9).collect()


def test_main_text_without_boilerplate_or_template():
    page = """<html><head><title>T</title><style>p{}</style><body><nav><p>Menu</nav><div class="cookie-notice">Yes?</div>
        <article><h1>A &amp; B</h1><p><b>One<br>line<p>Two&nbsp; <i>words</i><form>Mail</form><ul><li>x<li>y</ul>
        <section id="comments"><p>First!</p></section></article><footer>End"""
    assert [text for _, text in html_extraction.page_blocks(page, None)] == ["A & B", "One line", "Two words", "x", "y"]
    assert html_extraction.page_blocks(None, None) == []


@pytest.mark.parametrize("html", [
    '<main class="has-sidebar"><p>Text</main>', '<div class="content no-comments"><p>Text</div>', '<article class="post tag-social"><p>Text</article>',
    '<article><div class="article-header"><p>Text</div></article>', '<div class="widget"><article class="promo"><p>Text</article></div>',
    '<article><p>Text</article><div id="comments"><article class="comment"><p>First!</article></div>',
    '<div class="menu"><main><p>Text<div class="ad">Buy</div></main></div>',
])
def test_class_names_do_not_hide_the_article(html):
    assert [text for _, text in html_extraction.page_blocks(html, None)] == ["Text"]


@pytest.mark.parametrize(("html", "blocks"), [
    ("<p>Hello <script>track()</script>world</p>", ["Hello world"]),
    ("<p>Press <button>Go <b>now</b></button>the <svg><title>x</title></svg>key</p><p>b", ["Press the key", "b"]),
    ('<p>See <span class="share">now</span> here</p><p><span class="share">Share <b>this</b></span> </p>', ["See now here"]),
    ("<div><button>Open</div><p>Text", ["Text"]),
    *[(f'<p>Text</p><div class="{name}">Other</div>', ["Text"]) for name in ("comment-list", "user-comments", "site-notice", "advert-box", "site-header")],
    *[(f'<p>Text</p><div class="{name}">Other</div>', ["Text", "Other"]) for name in ("list", "box-header", "no-comments", "user-guide")],
])
def test_blocks_end_at_block_elements_only(html, blocks):
    assert [text for _, text in html_extraction.page_blocks(html, None)] == blocks


def test_small_hosts_keep_what_they_repeat(spark):
    pages = spark.createDataFrame([(i, "http://a.org/", f"<p>Always the same</p><p>Text {i}") for i in range(4)], "page_id long, url string, html string")
    for least, kept in ((4, 0), (5, 4)):
        assert html_extraction.extract_text(spark, pages, least).where("text like 'Always%'").count() == kept


def test_broken_deep_and_long_pages_keep_their_text():
    assert [text for _, text in html_extraction.page_blocks("<p>a<![x[ y ]]><p>b<![ z", None)] == ["a", "b"]
    deep = "<article>" + "<div>" * 5000 + "x" + "</div>" * 5000 + "<p>y</article>"
    assert [text for _, text in html_extraction.page_blocks(deep, deep)] == ["x", "y"]
    long = "<article>" + "<ul><li><p>a</ul><p>b</p>" * 2000 + "</article>"
    slots = [slot for slot, _ in html_extraction.page_blocks(long, long.replace("<article>", "<article><h1>t</h1>"))]
    assert slots == sorted(set(slots)) and slots[0] > 0


def test_alignment_has_as_many_pairs_as_plain_tree_matching():
    def plain(a, b):
        if a.label != b.label:
            return 0
        best = [[0] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
        for i, x in enumerate(a.children, 1):
            for j, y in enumerate(b.children, 1):
                best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + plain(x, y))
        return 1 + best[-1][-1]

    def numbered(node):
        return (node.number >= 0) + sum(numbered(child) for child in node.children)

    rng = random.Random(3)

    def markup(depth):
        tag = rng.choice(["div", "section", "ul"])
        return f"<{tag}>" + "".join(markup(depth - 1) for _ in range(rng.randrange(5)) if depth) + f"</{tag}>"

    for _ in range(200):
        page, other = (html_extraction.Page(markup(3) + markup(3)).root for _ in range(2))
        expected = plain(page, other)
        waiting = [other]
        while waiting:
            node = waiting.pop()
            node.number = 0
            waiting += node.children
        html_extraction.align(page, other, {})
        assert numbered(page) == expected


def test_text_repeated_on_all_pages_of_a_host_is_template(spark):
    html = "<body><article><h1>Title {0}</h1><p>Read more on our site</p><p>Body {0}</p><p>Last {0}</p></article>"
    pages = [(i, f"http://h.org/{i}", html.format(i)) for i in range(20)] + [(50, "http://o.org/1", html.format(50)), (51, None, None), (52, "x", "")]
    found = {r.page_id: r.text for r in html_extraction.extract_text(spark, spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title 3\n\nBody 3\n\nLast 3"
    assert found[50] == "Title 50\n\nRead more on our site\n\nBody 50\n\nLast 50"
    assert found[51] == found[52] == ""


def main_texts(spark, htmls: list[str]) -> list[str]:
    """The main texts of pages of one host."""
    pages = spark.createDataFrame([(i, f"http://h.org/{i}", html) for i, html in enumerate(htmls)], "page_id long, url string, html string")
    return [r.text for r in html_extraction.extract_text(spark, pages).orderBy("page_id").collect()]


def test_a_page_without_the_repeated_text_keeps_its_own(spark):
    htmls = [f"<article><p>Read more on our site</p><p>Body {i}</p><p>Last {i}</p></article>" for i in range(19)]
    found = main_texts(spark, [*htmls, "<article><p>Body 19</p><p>Last 19</p></article>"])
    assert found[19] == "Body 19\n\nLast 19"


def test_repeated_text_that_the_reference_page_lacks_is_template(spark):
    layouts = ["<article><div class='a'><p>Keep in touch</p><p>Body {0}</p></div></article>",
               "<article><section><h2>Our offers</h2><p>Body {0}</p></section></article>"]
    found = main_texts(spark, [layouts[i % 2].format(i) for i in range(40)] + ["<p>Not found</p>"])
    assert found == [*[f"Body {i}" for i in range(40)], "Not found"]


def test_fingerprints_follow_the_next_document(spark, documents, rows, nothing):
    pairs = fuzzy_hash.with_next(spark, documents)
    ordered = [r for r in pairs.collect() if r.doc_id is not None]
    assert len(pairs.collect()) == len(rows)
    texts = {i: {t for j, t in rows if j == i} for i, _ in rows}
    below = {i: max([j for j in texts if j is not None and j < i], default=None) for i in texts if i is not None}
    assert all(r.next_text in texts[r.doc_id] | texts[below[r.doc_id]] for r in ordered)
    assert any(r.next_text == rows[-1][1] for r in pairs.where("doc_id is null").collect())  # the last is followed by the first
    found = fuzzy_hash.compare_with_edits(pairs).collect()
    assert {r.fingerprint for r in found if r.doc_id in (1, 2)} == {fuzzy_hash.fingerprint(rows[0][1])}
    assert fuzzy_hash.compare_with_edits(fuzzy_hash.with_next(spark, nothing)).count() == 0


def test_likeness_follows_the_share_of_text_kept():
    a, b = prose(11, 2000), prose(12, 2000)
    full, half, none = (fuzzy_hash.likeness(fuzzy_hash.fingerprint(a), fuzzy_hash.fingerprint(t)) for t in (a, fuzzy_hash.half_replaced(a, b), b))
    assert full == 1 and 0.35 < half < 0.9 and none < 0.2
    assert fuzzy_hash.likeness(fuzzy_hash.fingerprint(a), fuzzy_hash.fingerprint("x" + a)) > 0.9


def test_fingerprints_of_repetitive_texts_stay_short_and_cover_the_whole_text():
    for unit in ("a", "token ", "é ", "0af"):
        long = unit * 300_000
        assert len(fuzzy_hash.fingerprint(long)) < 600
        changed = {fuzzy_hash.fingerprint(long + end) for end in ("", "one", "other", "more words")}
        assert len(changed) > 1


def test_fingerprints_of_repetitive_texts_follow_the_share_of_text_kept():
    line, other = "the same line again and again\n" * 3000, prose(21, 30_000)
    varied = "".join(f"the same line again and again {i % 7}\n" for i in range(3000))
    for text in (line, varied, "a" * 90_000, line[:40_000] + prose(22, 12_000)):
        edited = fuzzy_hash.half_replaced(text, other)
        assert 0.3 < fuzzy_hash.likeness(fuzzy_hash.fingerprint(text), fuzzy_hash.fingerprint(edited)) < 0.75
    # Only the opening is shared.
    a, b = (fuzzy_hash.fingerprint(line[:20_000] + prose(seed, 20_000)) for seed in (23, 24))
    assert fuzzy_hash.likeness(a, b) < 0.5
