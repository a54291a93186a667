"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts, pages and credentials are made up for the tests.
"""

import hashlib
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratus.llm import bpe, dom, encoding, exact_dedup, graph, language_id, layouts, main_text, mixing, repeated_spans, secrets, similar_texts, similar_vectors

ODD = [None, "", " \n\t", "a", "Zoë 🙂 漢字 1234 !?'re", "x" * 5000, "same text here", "same text here", "same  text\nhere "]
SCHEMA = "doc_id long, text string, lang string, source string, id string, key string, node string"


def table(spark, texts, source=lambda i: "s"):
    """Documents with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "en", source(i), "x", "y", "z") for i, t in enumerate(texts)], SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


@pytest.fixture(scope="module")
def corpus():
    """Odd texts, random ones, edited copies of them and passages that several share."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdef", k=3)) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.choice([3, 40, 150]))) for _ in range(120)]
    passage = " ".join(draw.choices(words, k=45))
    for i in range(0, 120, 4):
        edited = texts[i].split()
        edited[draw.randrange(len(edited))] = "Edited"
        texts.append(" ".join(edited).upper() if i % 3 else " ".join(edited))
    texts += [f"{t} {passage} {t}" for t in texts[:20]] + ["w " * 90, "w " * 34]
    return [*ODD, *texts]


def test_encoding_equals_the_library_and_decodes(spark, tokenizers):
    path = encoding.tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    with open(path, "rb") as f:
        ranks = bpe.rank_file(f.read()).ids
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(1)
    texts = [*ODD, *("".join(draw.choices("abetnos \n'!?é漢🙂12\t_-=\x1c\x85", k=200)) for _ in range(200))]
    encoded = encoding.encode(table(spark, texts), path)
    got = by_id(encoded)
    assert all(got[i]["token_ids"] == library.encode_ordinary(t or "") for i, t in enumerate(texts))
    back = by_id(encoding.decode(encoded, path))
    assert all(back[i]["text"] == (t or "") for i, t in enumerate(texts))
    digests = by_id(encoding.round_trip(table(spark, texts), path))
    assert all(digests[i]["decoded_sha256"] == hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts))


def test_token_counts_equal_the_library(spark, tokenizers):
    path = encoding.tokenizer_file("byte_bpe_50k.json", tokenizers)
    library = Tokenizer.from_file(path)
    texts = [*ODD, "a!<|endoftext|>b <|endoftext|>", "word " * 2000]
    got = by_id(encoding.count_tokens(table(spark, texts), path, limit=100))
    for i, t in enumerate(texts):
        assert got[i]["n_tokens"] == len(library.encode(t or "", add_special_tokens=False).ids)
        assert len(library.encode((t or "")[: got[i]["cut_chars"]], add_special_tokens=False).ids) <= 100 or "endoftext" in t


def test_cut_inside_a_piece(spark, tokenizers):
    path = encoding.tokenizer_file("byte_bpe_50k.json", tokenizers)
    library = Tokenizer.from_file(path)
    texts = ["qzxjkv" * 60, "one two " + "qzxjkv" * 60, "a \n\n  b's  c" * 40, "漢字" * 90]
    got = by_id(encoding.count_tokens(table(spark, texts), path, limit=50))
    for i, t in enumerate(texts):
        assert got[i]["cut_chars"] == max(n for n in range(len(t) + 1) if len(library.encode(t[:n], add_special_tokens=False).ids) <= 50)


def test_prefix_counts_equal_encoding_every_prefix(tokenizers):
    path = encoding.tokenizer_file("byte_bpe_50k.json", tokenizers)
    library = Tokenizer.from_file(path)
    with open(path, "rb") as f:
        prefixes = bpe.PrefixTable(bpe.merges_file(f.read()))
    for text in ["  They're   here,\n\n 12345 unbelievable' things'll pass  ", "漢字🙂 it's", "'re've", ""]:
        want = [len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
        assert encoding.prefix_token_counts(text, prefixes) == want


def test_stored_prefix_counts_answer_any_budget(spark, tokenizers):
    path = encoding.tokenizer_file("byte_bpe_50k.json", tokenizers)
    library = Tokenizer.from_file(path)
    texts = [None, "", "  They're \n\n here, 12345 unbelievable\t things'll pass  ", "漢字🙂 it's"]
    stored = encoding.store_prefix_counts(table(spark, texts), path)
    for limit in (0, 3, 100):
        got = by_id(stored.select("doc_id", encoding.within_budget(F.col("counts"), limit).alias("chars")))
        for i, t in enumerate(texts):
            t = t or ""
            assert got[i]["chars"] == max(n for n in range(len(t) + 1) if len(library.encode(t[:n], add_special_tokens=False).ids) <= limit)


@pytest.mark.parametrize("unit", ["\n \t", " ", "x"])
def test_long_runs_take_time_in_proportion(spark, tokenizers, unit):
    path = encoding.tokenizer_file("byte_bpe_50k.json", tokenizers)
    library = Tokenizer.from_file(path)
    text = "a " * 1000 + unit * 100_000
    begun = time.monotonic()
    got = by_id(encoding.count_tokens(table(spark, [text]), path, limit=1024))[0]
    assert time.monotonic() - begun < 30
    assert (got["n_bytes"], got["n_tokens"], got["over_limit"]) == (len(text), len(library.encode(text, add_special_tokens=False).ids), True)
    fits = lambda n: len(library.encode(text[:n], add_special_tokens=False).ids) <= 1024
    assert fits(got["cut_chars"]) and not fits(got["cut_chars"] + 1)


def test_exact_duplicates(spark, corpus, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BLOCK", 16)  # several rounds of naming
    groups = defaultdict(list)
    for i, t in enumerate(corpus):
        groups[re.sub(r"[\x20\x09-\x0d]", "", t or "")].append((-len(t or ""), i))
    got = by_id(exact_dedup.mark_duplicates(table(spark, corpus)))
    for bare, rows in groups.items():
        for _, i in rows:
            assert got[i][1:] == (min(rows)[1], len(rows), i == min(rows)[1], hashlib.sha256(bare.encode()).hexdigest())


@pytest.mark.parametrize("hot", [10, 100_000])
def test_repeated_spans(spark, corpus, monkeypatch, hot):
    monkeypatch.setattr(repeated_spans, "MOST_HOT", hot)
    k, words = 35, [(t or "").encode().split() for t in corpus]
    seen = Counter(tuple(w[i : i + k]) for w in words for i in range(len(w) - k + 1))
    got = by_id(repeated_spans.remove_repeated(table(spark, corpus), window=k, with_text=True))
    for doc, w in enumerate(words):
        gone = {j for i in range(len(w) - k + 1) if seen[tuple(w[i : i + k])] > 1 for j in range(i, i + k)}
        assert got[doc]["text"].encode() == b" ".join(x for i, x in enumerate(w) if i not in gone)
        assert (got[doc]["n_words"], got[doc]["n_removed"]) == (len(w), len(gone))


@pytest.mark.parametrize("crowd", [1, 50])
def test_similar_texts(spark, corpus, monkeypatch, crowd):
    sets = []
    for t in corpus:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 75 * len(x | y) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    monkeypatch.setattr(similar_texts, "CROWD", crowd)
    monkeypatch.setattr(similar_texts, "BLOCK", 4)
    monkeypatch.setattr(similar_texts, "HUB_ROUNDS", 1)
    got = by_id(similar_texts.similar_groups(table(spark, corpus)))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_similar_vectors(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(40, 64))
    vectors = [*base, *(base + 0.25 * draw.normal(size=base.shape)), *(base[:5] * 3), *([base[0]] * 300)]
    rows = [(i, [float(x) for x in v], i % 2 if i < 80 else 0) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 64, [None] * 64, [float("nan")] * 64, [float("inf")] * 64]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    got = by_id(similar_vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")), "vec_id")
    units = np.stack([v / np.linalg.norm(v) for v in vectors])
    labels = np.array([r[2] for r in rows[: len(vectors)]])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    found = np.array([got[i]["n_links"] for i in range(len(vectors))])
    assert (found <= linked.sum(axis=1)).all() and found.sum() >= 0.99 * linked.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i and got[i]["kept"] for i in [*range(1000, 1006), 2000])
    assert got[304]["component_id"] == 0 and not got[304]["kept"]


def test_language_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language_id.fit(docs.where("doc_id % 4 <> 1"))
    held = language_id.identify(docs.where("doc_id % 4 = 1"), model).join(docs, "doc_id")
    assert held.where("lang = lang_pred").count() > 0.98 * held.count()
    assert held.where("rejected").count() == 0
    odd = by_id(language_id.identify(table(spark, [None, "", "12 !?", "漢字仮名交じり文"]), model))
    assert [odd[i]["lang_pred"] for i in range(3)] == ["und"] * 3 and all(r["rejected"] for r in odd.values())


@pytest.mark.parametrize("unknown", ["de", "es", "fr"])
def test_unlearned_language_is_rejected(spark, data_dir, unknown):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language_id.fit(docs.where(F.col("lang") != unknown).where("doc_id % 4 <> 1"))
    found = language_id.identify(docs.where("length(text) > 1000"), model).join(docs, "doc_id")
    foreign = found.where(F.col("lang") == unknown)
    assert foreign.where("rejected").count() > 0.95 * foreign.count() > 0
    assert found.where(F.col("lang") != unknown).where("doc_id % 4 = 1 and rejected").count() == 0


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP", 50)  # several levels of the reduction tree
    texts = [None, "", *("w " * (1 + i % 37) for i in range(3000))]
    docs = table(spark, texts, lambda i: [None, "a", "b", "b", "b", "b", "c"][i % 7])
    rows = mixing.mix(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert sorted(map(tuple, mixing.mix(docs).collect())) == sorted(map(tuple, mixing.mix(docs).collect()))
    total = rows["size"].sum()
    for _, own in rows.groupby("source", dropna=False):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 37
        assert own["target"].iloc[0] <= 3 * own["size"].sum() + 1e-6
    assert abs(rows.groupby("source", dropna=False)["target"].first().sum() - total) < 1e-3 * total
    assert (rows["taken"] <= 3 * rows["size"]).all()


def test_secrets_and_linked_parts(spark):
    blob = "aB3" * 12
    texts = [
        None,
        "secret=token: abcdefgh",
        f"AKIA{'Q7' * 8} {blob} at https://api.example.com/v1",
        f"{blob} alone, https://example.com too",
        f"é🙂 Password = hunter22 user: someone {'0a' * 12}",
        f"user: someone {'x ' * 300} password=hunter22",
    ]
    got = by_id(secrets.scan(table(spark, texts)))
    assert got[0]["spans"] == "" and got[0]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert got[1]["spans"] == ""  # the first match is too short and hides the rest
    assert got[2]["spans"] == "access:0:20,blob:21:57,endpoint:61:87" and got[2]["n_linked"] == 2
    assert got[3]["spans"] == ""
    assert got[4]["spans"] == "assign:3:22,user:23:36,hex:37:61"
    assert got[5]["spans"] == f"assign:{len(texts[5]) - 17}:{len(texts[5])}"


def test_main_text(spark):
    model = main_text.fit(spark)
    pages = [
        None,
        "",
        '<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1><p>One<br>two  three.</p><p>Four</p>'
        '<div class="ad">Buy</div></article><section class="comments"><p>First!</p></section><footer>&copy; me</footer></body></html>',
    ]
    df = spark.createDataFrame([(i, "u", p, "x") for i, p in enumerate(pages)], "page_id long, url string, html string, text string")
    got = by_id(main_text.extract(df, model), "page_id")
    assert [got[i]["text"] for i in range(3)] == ["", "", "A & B\nOne two three.\nFour"]
    right = 0
    for seed in range(5000, 5100):  # layouts that the model has not seen
        html = layouts.page(seed)
        bare = re.sub(r'<(\w+)[^>]* data-main="0">.*?</\1>', "", html) if not re.search(r'<(\w+)[^>]* data-main="0">(?:(?!</\1>).)*<\1', html) else None
        right += bare is None or main_text.main_texts([html], model) == main_text.main_texts([bare], model)
    assert right >= 95


def test_main_text_straight_in_the_frame(spark):
    model = main_text.fit(spark)
    long = " ".join(["A sentence of the article, with enough words to be read by someone."] * 5)
    menu = '<nav><a href="/">Home</a> <a href="/a">About</a></nav>'
    pages = {
        "<html><body>Long article<br>second line</body></html>": "Long article second line",
        "Long article <b>x</b> more": "Long article x more",
        f"<html><body>{menu}<h1>Title</h1>{long} <a href='/b'>a link</a> {long}<h2>Next</h2>{long}</body></html>": f"Title\n{long} a link {long}\nNext\n{long}",
        f"<html><body>{menu}<div class='content'><p>{long}</p></div></div>{long}</body></html>": f"{long}\n{long}",
        f"<html><body>{menu}<article><p>{long}</p></article><hr>&copy; me</body></html>": long,
    }
    assert main_text.main_texts(list(pages), model) == list(pages.values())
    right = 0
    for seed in range(5004, 5504, 5):  # unseen layouts of this kind, with their bare text unmarked
        html = layouts.page(seed)
        elements, label = dom.parse(html), []
        for e in elements:
            label.append(e.main or (label[e.parent] if e.parent >= 0 else None))
        article = " ".join(dom.blocks(elements, [x == "1" for x in label])).split()
        found = " ".join(main_text.main_texts([re.sub("</?run[^>]*>", "", html)], model)).split()
        right += not Counter(article) - Counter(found)
    assert right >= 95


def test_sibling_share_counts_all_siblings():
    elements = dom.parse("<ul>" + "<li>x</li>" * 60 + "<p>x</p>" * 60 + "</ul>")
    rows = dom.features(elements, {})
    assert {row[12] for e, row in zip(elements, rows) if e.parent >= 0 and elements[e.parent].name == "ul"} == {0.5}


def test_components(spark):
    draw = random.Random(4)
    edges = [(i, i + 1) for i in range(60)] + [(draw.randrange(100, 200), draw.randrange(100, 200)) for _ in range(60)]
    group = {n: n for e in edges for n in e}
    for _ in group:
        for a, b in edges:
            group[a] = group[b] = min(group[a], group[b])
    got = {r["node"]: r["component"] for r in graph.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: g for n, g in group.items() if any(a != b and n in (a, b) for a, b in edges)}


def test_empty_tables(spark, tokenizers):
    none = table(spark, ["x"]).where("false")
    path = encoding.tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    for run in (exact_dedup.mark_duplicates, repeated_spans.remove_repeated, similar_texts.similar_groups, mixing.mix, secrets.scan, lambda d: encoding.encode(d, path)):
        assert run(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert similar_vectors.similar_vectors(vectors).count() == 0
    unlearned = language_id.fit(none)
    assert language_id.identify(none, unlearned).count() == 0
    assert [tuple(r) for r in language_id.identify(table(spark, ["some text"]), unlearned).collect()] == [(0, "und", 0.0, True)]


def test_rows_without_or_with_the_same_id(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f"), (1, "other words in this one"), (1, "other words in this one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit(None).cast("string"))
    for run in (exact_dedup.mark_duplicates, repeated_spans.remove_repeated, similar_texts.similar_groups, mixing.mix, secrets.scan):
        assert run(docs).count() == len(rows)
