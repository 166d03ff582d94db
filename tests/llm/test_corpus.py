"""Corpus operators against brute force, exact round trips and held-out rows. All texts are made up for the tests."""

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodestar.llm import (context_model, decontamination, extraction, language, packing, quality, rules, sharding, simhash,
                          toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, start string"
SYLLABLES = {"en": ["the", "ing", "er", "on", "st", "wh", "ea", "nd"], "de": ["sch", "ung", "ein", "keit", "ü", "ver", "ch", "zu"]}
INSULTS = ["blockhead", "nitwit", "dimwit", "numskull"]


def words(rng, n, lang="en"):
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)]


def frame(spark, texts, langs=None):
    langs = langs or [None] * len(texts)
    return spark.createDataFrame([(i, t, lang, None, None, 1.5, "x") for i, (t, lang) in enumerate(zip(texts, langs))], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, letterless, one-word and very long texts, a repeated row and a row without an id."""
    texts = [None, "", " \n\t ", "123 *** 456", "word", "So long a text, it never ends. " * 20_000, "A b\nA b\n\nA  b", "A b\nA b\n\nA  b"]
    return frame(spark, texts).union(frame(spark, ["So it is."] * 2)).union(
        spark.createDataFrame([(None, "no id", None, None, None, None, None)], SCHEMA))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(1)
    base = [" ".join(words(rng, 80)) for _ in range(12)]
    texts = base + [None, "", "two words"]
    for text in base[:6]:
        for _ in range(12):
            changed = text.split()
            changed[rng.randrange(80)] = "changed"
            texts.append(" ".join(changed).upper() if rng.random() < 0.3 else " ".join(changed))
    prints = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        runs = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    component = list(range(len(texts)))
    for _ in texts:
        component = [min(component[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    got = simhash.near_duplicates(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.fingerprint for r in got] == [f"{p:016x}" for p in prints]
    assert [r.component_id for r in got] == component and len(set(component)) < len(texts) - 20
    kept = simhash.first_of_each_group(frame(spark, texts))
    assert {r.doc_id for r in kept.collect()} == set(component) and len(kept.columns) == 7


@pytest.mark.parametrize("bits", [0, 1, 3, 5])
def test_every_near_fingerprint_is_found(spark, bits):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(20)}
    for v in list(values):
        values |= {v ^ sum(1 << b for b in rng.sample(range(64), k)) for k in range(1, 7)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long"), bits).collect()
    want = {frozenset((a, b)) for a in signed for b in signed if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= bits}
    assert {frozenset((r.src, r.dst)) for r in links} == want


def test_fingerprint_lookups_are_not_broadcast(spark, capsys):
    few = spark.createDataFrame([(i,) for i in range(10)], "fp long")
    simhash.near_fingerprints(few).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_packing_is_an_exact_round_trip(spark, odd):
    folder = os.environ["TOKENIZER_DIR"]
    own = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rng = random.Random(3)
    texts = ["  two  spaces ", "it 's   odd\n\n text\t", "a \n b", "é ü 中文 🙂 x", None] + [" ".join(words(rng, rng.randint(1, 900))) for _ in range(60)]
    rows = packing.pack(frame(spark, texts), folder).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids, at = own.encode(text or "", add_special_tokens=False).ids + [0], 0
        for r in sorted(by_doc[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024
    assert sum(r.length for r in rows) > 0.95 * 1024 * len(by_sequence)
    assert packing.pack(odd, folder).where("start = 0").count() == odd.count()


def test_benchmark_passages_and_paraphrases_are_found(spark, odd):
    rng = random.Random(4)
    items = [" ".join(words(rng, n)) + ". " + " ".join(words(rng, 8)) + "." for n in (12, 25, 45, 70)]
    texts = [" ".join(words(rng, 200)) for _ in range(40)]
    for i, item in enumerate(items):
        for k in (0, 1):
            inserted = item.split()
            if k:
                for place in range(3, len(inserted) - 9, 7):
                    inserted[place] = "reworded"
            at = rng.randrange(150)
            w = texts[4 * i + k].split()
            texts[4 * i + k] = " ".join(w[:at] + inserted + w[at:]).upper()
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (None, "x")], "item_id long, text string")
    docs = frame(spark, texts)
    found = decontamination.search(docs, benchmark, docs.columns, "score").collect()
    assert {(r.doc_id, m.item_id) for r in found for m in r.score} == {(4 * i + k, i) for i in range(4) for k in (0, 1)}
    assert decontamination.drop_contaminated(docs, benchmark).count() == 32
    assert decontamination.drop_contaminated(odd, benchmark.limit(0)).count() == odd.count()


def test_copies_are_found_in_a_large_benchmark(spark):
    rng = random.Random(31)
    items = [" ".join(words(rng, rng.randint(20, 59))) for _ in range(3000)]
    copied = rng.sample(range(3000), 150)
    texts = []
    for i in copied:  # one word in nine is replaced, so that no long run is left
        item = [rng.choice(words(rng, 3)) if k % 9 == 8 else w for k, w in enumerate(items[i].split())]
        texts.append(" ".join(words(rng, 60) + item + words(rng, 60)))
    found = decontamination.search(frame(spark, texts), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    got = {(r.doc_id, m.item_id) for r in found.collect() for m in r.matches}
    assert len(got & set(enumerate(copied))) >= 148


def test_partial_copies_are_found(spark):
    rng = random.Random(32)
    items = [" ".join(words(rng, 40)) + ". " + " ".join(words(rng, 12)) + "." for _ in range(30)] + [" ".join(words(rng, 120)) for _ in range(30)]
    # Without the last sentence; across the middle of a long item; and a run too short to be a copy.
    parts = [item.split()[:40] if i < 30 else item.split()[40:80] for i, item in enumerate(items)] + [items[0].split()[5:15]]
    texts = [" ".join(words(rng, 50) + part + words(rng, 50)) for part in parts]
    found = decontamination.search(frame(spark, texts), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, m.item_id) for r in found.collect() for m in r.matches} == {(i, i) for i in range(60)}


def test_short_items_are_found_in_longer_text(spark):
    rng = random.Random(33)
    rare = ["".join(rng.choices(SYLLABLES["en"], k=5)) for _ in range(560)]
    items = [" ".join(rare[9 * i:9 * i + 9]) for i in range(40)] + [" ".join(rare[360 + 5 * i:365 + 5 * i]) for i in range(40)]
    items += ["the", "er on"]
    texts = []
    for i, item in enumerate(items[:80]):
        w = item.split()
        if i < 40:
            w[2] = w[6] = "reworded"
        texts.append(" ".join(words(rng, 60) + w + words(rng, 60)) + " er on the")
    found = decontamination.search(frame(spark, texts), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    got = {(r.doc_id, m.item_id) for r in found.collect() for m in r.matches}
    assert got == {(i, i) for i in range(80)}


def test_common_words_is_the_longest_common_subsequence():
    rng = random.Random(5)
    for _ in range(200):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert decontamination.common_words(a, b) == table[-1][-1]


def test_languages_of_new_texts(spark, odd):
    rng = random.Random(6)
    langs = ["en", "de"] * 60
    docs = frame(spark, [" ".join(words(rng, 60, x)) for x in langs], langs)
    model = language.fit(docs)
    new = frame(spark, [" ".join(words(rng, 30, x)) for x in langs])
    assert [r.lang_pred for r in language.identify(new, model).orderBy("doc_id").collect()] == langs
    got = language.identify(odd, model, odd.columns)
    assert got.where("lang_pred = 'und'").count() == 4 and got.count() == odd.count()
    assert language.identify(odd, language.fit(odd)).where("lang_pred != 'und'").isEmpty()


def test_toxic_texts_are_told_apart(spark, odd):
    rng = random.Random(7)

    def text(bad):
        w = words(rng, 60)
        for _ in range(3 * bad):
            w.insert(rng.randrange(60), rng.choice(INSULTS))
        return " ".join(w)

    truth = [i % 4 == 0 for i in range(400)]
    model = toxicity.fit_texts([text(x).encode() for x in truth], truth)
    right = [(model.score(text(x).encode()) >= toxicity.THRESHOLD) == x for x in truth]
    assert sum(right) > 0.95 * len(right)
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    assert toxicity.drop_toxic(odd, labels).count() == odd.count()
    assert toxicity.score(odd, model, odd.columns, "score").columns == [c for c in odd.columns if c != "score"] + ["score"]


def test_quality_of_new_texts(spark, odd):
    rng = random.Random(8)

    def text(good):
        return " ".join(w if good else w + "***" for w in words(rng, 50))

    truth = np.array([i % 3 > 0 for i in range(300)])
    model = quality.fit_texts(pa.array([text(x) for x in truth]), truth)
    scores = [r.score for r in quality.score(frame(spark, [text(x) for x in truth]), model).orderBy("doc_id").collect()]
    assert ((np.array(scores) >= 0.5) == truth).mean() > 0.97
    assert quality.score(odd, model).where("score between 0 and 1").count() == odd.count()


def test_rule_statistics_match_plain_counts(spark, odd):
    rng = random.Random(9)
    texts = [r.text or "" for r in odd.collect() if len(r.text or "") < 1000]
    for _ in range(60):
        lines = [" ".join(words(rng, rng.randint(0, 14))) + rng.choice(["", "#", " | é"]) for _ in range(6)]
        texts.append("\n".join(rng.choices(lines, k=9)))
    got = rules.judge(frame(spark, texts), rules.QualityRules()).orderBy("doc_id").collect()
    for text, r in zip(texts, got):
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = collections.Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        repeated = {j for i in range(len(w) - 7) if runs[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w)) == (not r.kept)
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    assert rules.judge(odd, rules.fit(odd, labels)).count() == odd.count()


def test_isolation_forest_sets_outliers_apart():
    rng = np.random.default_rng(10)
    usual = rng.normal(size=(500, 4))
    forest = rules.IsolationForest(usual)
    assert forest.score(usual + 8).min() > np.quantile(forest.score(usual), 0.95)


def test_threshold_comes_from_all_labelled_documents(spark):
    rng = np.random.default_rng(3)
    scores, good = rng.integers(0, 5000, 30000) / 5000, rng.random(30000) < 0.8  # many equal scores
    good &= scores < 0.7
    rows = spark.createDataFrame(list(zip(scores.tolist(), good.astype(int).tolist())), "anomaly double, label int")
    ahead = {s: n for s, n in zip(np.sort(scores).tolist(), np.cumsum(np.where(good[np.argsort(scores)], 1, -1)).tolist())}
    assert rules._best_threshold(rows, 64) == max(ahead, key=lambda s: (ahead[s], s))


def test_trees_draw_from_all_good_documents(spark):
    ids = spark.range(30000).select(F.col("id").alias("doc_id"), *(F.col("id").alias(c) for c in rules.COUNTS + rules.OTHERS))
    drawn = rules._drawn(ids, 30000)
    assert [len(rows) for rows in drawn] == [rules.TREE_ROWS] * rules.TREES
    seen = {float(x) for rows in drawn for x in rows[:, 0]}
    assert len(seen) > 15000 and np.log1p(29900) < max(seen)  # a share of one bounded sample would repeat itself


def test_context_tree_is_a_distribution_and_nears_the_sources_entropy(spark, odd):
    rng = random.Random(11)
    docs = frame(spark, [" ".join(words(rng, 60)) for _ in range(300)])
    got = context_model.score(docs.where("doc_id < 200"), docs.where("doc_id >= 200")).collect()
    # A word is one of four lengths, 2.5 syllables on average, each one of eight.
    entropy = math.log2(4) + 2.5 * math.log2(8)
    assert -math.log2(10) * sum(r.score for r in got) / sum(r.n_tokens for r in got) < 1.1 * entropy
    data = np.frombuffer(b"the thing on the stand", np.uint8)
    found = context_model.runs(data, np.array([0, len(data)]))[1]
    tree = context_model.ContextTree(*np.unique(found, return_counts=True))
    for run in [*found[:8].tolist(), 0x7A7A7A7A7A00]:
        assert (10 ** tree.score((run & ~255) + np.arange(256))).sum() == pytest.approx(1, abs=1e-3)
    assert context_model.score(odd, docs).where("score < 0").count() == odd.count()
    assert context_model.score(odd, docs.limit(0)).where("n_known = 0").count() == odd.count()


def test_rare_runs_are_learned(spark):
    letters = np.random.default_rng(34).integers(97, 123, 1_400_000).astype(np.uint8).tobytes().decode()
    training = frame(spark, [letters[i:i + 1000] for i in range(0, len(letters), 1000)])  # nearly every run occurs once
    assert context_model.score(frame(spark, [letters[:1000]]), training).first().bits_per_byte < 4.8


def test_word_base_matches_plain_counts(spark, odd):
    small = odd.where("doc_id is null or length(text) < 1000 or text is null")
    texts = [r.text or "" for r in small.collect()]
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", t.lower()), None] for t in texts]
    counts = collections.Counter(x for t in tokens for x in t)
    n, v = sum(counts.values()), len(counts)
    want = sorted((len(t), len(t), n, round(sum(math.log10((counts[x] + 0.1) / (n + 0.1 * (v + 1))) for x in t), 6)) for t in tokens)
    got = context_model.score(small, small).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want


def test_main_text_leaves_the_frame_out(spark):
    html = """<!DOCTYPE html><title>T</title><script>if (a < b) "</p>"</script><nav><a href=/>Home, sweet, home</a></nav>
      <div class="cookie-notice">We use cookies, many, many.</div><div id=content><h1>A &amp; B</h1><p>First
      <b>line</b>, with <a href=x>a link</a>,<br>and more text, so it counts.<p>Second&nbsp;one.<ul><li>x<li>y</ul></div>
      <div class="comments"><p>Great, great, great post!</p></div><footer>&copy; 2026</footer>"""
    pages = [(1, "u", html, 0), (2, None, None, 0), (3, "u", "", 0), (4, "u", "plain <![if x]> text", 0), (5, "u", "<nav>only", 0)]
    got = extraction.extract(spark.createDataFrame(pages, "page_id long, url string, html string, text long")).orderBy("page_id").collect()
    assert got[0].text == "A & B\nFirst line, with a link, and more text, so it counts.\nSecond one.\nx\ny"
    assert [r.text for r in got[1:3]] == ["", ""] and got[3].text.startswith("plain") and got[4].text == ""
    assert all(r.n_chars == len(r.text) for r in got)


def test_main_text_keeps_the_whole_article():
    lead, body = "A lead of some length, which says in a sentence or two what the text below is about.", "Long text, with commas. " * 300
    for tag in ("article", "div"):
        got = extraction.main_text(f"<body><{tag}><h1>Title</h1><p>{lead}</p><div><p>{body}</p></div></{tag}></body>")
        assert got == f"Title\n{lead}\n{body.strip()}"


def test_names_alone_do_not_remove_an_article():
    body = "Long text, with commas. " * 20
    for name in ("content has-sidebar", "post no-comments"):
        html = f"""<div class="{name}"><h2 id="related-work">Related work</h2><p>{body}</p><div class="sidebar">Other</div></div>"""
        assert extraction.main_text(html) == f"Related work\n{body.strip()}"


def test_shards_keep_their_limit(spark, odd):
    rng = random.Random(12)
    docs = frame(spark, ["x" * rng.randint(1, 900) for _ in range(500)] + ["y" * 5000])
    hot = docs.union(spark.createDataFrame([(7, "z" * 500, None, None, None, None, None)] * 100, SCHEMA))
    got = sharding.assign(hot, 4000).collect()
    size, rows = collections.Counter(), collections.Counter()
    for r in got:
        size[r.shard_bits, r.shard] += r.n_bytes
        rows[r.shard_bits, r.shard] += 1
    assert len(got) == 601 and all(r.shard_bytes == size[r.shard_bits, r.shard] for r in got)
    assert all(n <= 4000 or rows[k] == 1 for k, n in size.items())
    assert all(not (b < c and y >> (c - b) == x) for b, x in size for c, y in size), "one shard inside another"
    assert sharding.assign(odd, 100).count() == odd.count() and sharding.assign(odd.limit(0)).count() == 0


def test_shard_files_hold_all_rows(spark, odd, scratch):
    sharding.write_shards(odd.withColumnRenamed("source", "shard"), f"{scratch}/shards", 100)
    back = spark.read.parquet(f"{scratch}/shards")
    assert sorted(map(str, back.select("doc_id", "text").collect())) == sorted(map(str, odd.select("doc_id", "text").collect()))
    found = [(d, sum(f.endswith(".parquet") for f in files)) for d, _, files in os.walk(f"{scratch}/shards") if "prefix-" in d]
    assert len(found) > 1 and all(n == 1 for _, n in found)


def test_rarity_counts_every_document(spark):
    rng = random.Random(21)
    texts = [" ".join(rng.choices(["a", "b", "c", "d"], k=rng.randint(0, 4))) for _ in range(300)] + [None]
    idf = decontamination.rarity(frame(spark, texts).repartition(5))
    for word in "abcde":
        slot = int(decontamination.word_hashes(*decontamination.text_bytes(pa.array([word])))[1][0] % decontamination.SLOTS)
        n = sum(word in (t or "").split() for t in texts)
        assert idf[slot] == pytest.approx(max(0.01, math.log((len(texts) + 1) / (n + 0.5))), rel=1e-5)


def test_empty_tables(spark):
    docs = frame(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    folder = os.environ["TOKENIZER_DIR"]
    for result in (toxicity.drop_toxic(docs, labels), language.drop_unknown(docs), simhash.first_of_each_group(docs),
                   decontamination.drop_contaminated(docs, benchmark), packing.pack(docs, folder), context_model.score(docs, docs),
                   quality.score(docs, quality.fit(docs, labels)), rules.judge(docs, rules.fit(docs, labels))):
        assert result.isEmpty()


def test_odd_rows_survive_near_duplicates(spark, odd):
    got = simhash.near_duplicates(odd)
    assert got.count() == odd.count() and got.where("component_id is null").count() == 1
    kept = simhash.first_of_each_group(odd)
    # One row for each group, also where different texts share an id: blank ones, numbers, a word, a long text, A b, So it is, no id.
    texts = [" ".join((r.text or "").split()) for r in kept.collect()]
    assert len(texts) == len(set(texts)) == 7 and {"", "123 *** 456", "word", "A b A b A b", "So it is.", "no id"} < set(texts)
