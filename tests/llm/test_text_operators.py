"""Each operator against a brute-force version, an exact round trip or held-out accuracy. All texts are made up for the tests."""

import math
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from incidentstar.llm import context_tree, jaccard_join, packing, page_text, quality, repetition, snapshots, source_mixture, toxicity, vector_search
from incidentstar.llm.labelled_pages import labelled_pages
from incidentstar.llm.textarrays import slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = ("ka", "ro", "mi", "tes", "lu", "né", "zor", "pi")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Documents with near and exact copies, nulls, empty and long texts, repeated rows and ids."""
    rng = random.Random(1)
    out = []
    for k in range(60):
        text = prose(rng, rng.choice((1, 2, 5, 60, 120, 300)))
        out.append((k, text, f"s{k % 3}"))
        if k % 3 == 0:
            words = text.split(" ")
            for copy in range(rng.randint(1, 4)):
                changed = list(words)
                changed[rng.randrange(len(words))] = "Changed"
                out.append((1000 + 10 * k + copy, " ".join(changed) if copy else text, "s1"))
    line = prose(rng, 12)
    return [*out, (2000, None, None), (2001, "", "s0"), (2002, " \n\t", None), (2003, "\n".join([line] * 9), "s2"), (2004, prose(rng, 30_000), "s0"), (2005, "one two", "s1"), (2005, "one two", "s1"), (None, "one two three four", "s1")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, s, "en", "x") for i, t, s in rows], "doc_id long, text string, source string, lang string, node string").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id = -1")


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 90, 500_000), (5, 80, 200)])
def test_near_copies(docs, rows, nothing, monkeypatch, size, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)  # the second case deals groups out in many blocks
    sets = []
    for _, text, _ in rows:
        words = WORD.findall(lowered(text))
        sets.append(frozenset(tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, 1))) if words else frozenset())
    group, links = list(range(len(rows))), Counter()
    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * common >= percent * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = defaultdict(list)
    for k, (i, _, _) in enumerate(rows):
        least[group[k]] += [i] if i is not None else []
    want = Counter((i, len(sets[k]), min(least[group[k]], default=None), links[k]) for k, (i, _, _) in enumerate(rows))
    assert Counter(map(tuple, jaccard_join.near_copies(docs, size, percent).collect())) == want
    assert jaccard_join.near_copies(nothing, size, percent).count() == 0


def test_near_copies_through_a_text_without_id(spark):
    words = prose(random.Random(7), 60).split(" ")
    texts = [(1, words[:54]), (None, words[:57]), (2, words)]  # the first and the last are linked only through the other
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in texts], "doc_id long, text string")
    got = {(r.doc_id, r.component_id, r.n_links) for r in jaccard_join.near_copies(frame, 3, 94).collect()}
    assert got == {(1, 1, 1), (None, 1, 2), (2, 1, 1)}


def test_one_of_each_group(docs):
    kept = jaccard_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert ids.count(2005) == 1 and {2000, 2001, 2003} <= set(ids)


def test_one_of_each_group_tells_rows_of_an_id_apart(spark):
    rng = random.Random(6)
    a, b, c, d, e = (prose(rng, 80) for _ in range(5))
    table = [(1, a), (5, a), (5, b), (7, c), (7, c + " more"), (8, d), (None, d), (None, e), (None, e + " more"), (None, ""), (None, ""), (9, ""), (9, ""), (9, None), (10, "")]
    frame = spark.createDataFrame(table, "doc_id long, text string").repartition(3)
    kept = Counter((r.doc_id, r.text and r.text.removesuffix(" more")) for r in jaccard_join.one_of_each_group(frame).collect())
    assert kept == Counter([(1, a), (5, b), (7, c), (8, d), (None, e), (None, ""), (None, ""), (9, ""), (9, None), (10, "")])


def test_repetition(docs, rows, nothing):
    got = {(r.doc_id, r.n_words): r for r in repetition.repetition_rules(docs).collect()}
    for i, text, _ in rows:
        text = text or ""
        words, seen, repeated = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            repeated += bool(WORD.search(line)) and line in seen
            seen.add(line)
        grams = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        inside = {k + d for k in range(len(words) - 2) if grams[tuple(words[k : k + 3])] > 1 for d in range(3)}
        r = got[i, len(words)]
        assert (r.word_chars, r.n_dup_lines, r.n_repeat_words) == (sum(map(len, words)), repeated, len(inside))
        assert r.base_failed == (len(words) < 50 or 2 * len(inside) > len(words)) and not (r.base_failed and r.kept)
    assert repetition.repetition_rules(nothing).count() == 0


def test_context_tree(docs, rows, nothing):
    marked = docs.withColumn("held_out", F.col("doc_id") % 5 == 1)
    got = context_tree.score_texts(marked).collect()
    held = lambda i: i is not None and i % 5 == 1
    tokens = [(i, [*WORD.findall(lowered(t)), "\n"]) for i, t, _ in rows]
    counts = Counter(w for i, ws in tokens if not held(i) for w in ws)
    total = sum(counts.values())
    base = lambda ws: sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws)
    want = sorted((i or -1, len(ws), sum(counts[w] > 0 for w in ws), round(base(ws), 4)) for i, ws in tokens)
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in got) == want
    assert {r.train_tokens for r in got} == {total}
    assert np.mean([r.bits_per_byte for r in got if r.held_out and r.n_tokens > 50]) < 3
    assert context_tree.score_texts(nothing.withColumn("held_out", F.lit(False))).count() == 0


def test_context_tree_chances_add_up():
    code = np.arange(256, dtype=np.uint64) | np.uint64(int.from_bytes(b"abcabc", "big") << 8)
    counts = np.zeros(256, np.int64)
    counts[[97, 98]] = 3, 1
    key, sums = context_tree.subtree_sums(code, counts)
    full = np.zeros((65536, 3))
    full[key] = sums
    assert (10 ** context_tree.gram_scores(code, counts, context_tree.top_levels(full))).sum() == pytest.approx(1)


def plain_kneser_ney(trusted):
    """The probability of the last byte of an n-gram, by the textbook's recursion over dictionaries."""
    counts = {5: Counter(s[i - 4 : i + 1] for t in trusted for s in [b"\xff" * 4 + t.encode() + b"\xff"] for i in range(4, len(s)))}
    for order in (4, 3, 2, 1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])
    totals, discounts = defaultdict(Counter), {}
    for order, found in counts.items():
        n = [max(sum(v == k for v in found.values()), 1) for k in (1, 2, 3, 4)]
        base = n[0] / (n[0] + 2 * n[1])
        discounts[order] = [0, *(min(max(k - (k + 1) * base * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3))]
        for gram, v in found.items():
            totals[gram[:-1]]["n"] += v
            totals[gram[:-1]]["left"] += discounts[order][min(v, 3)]

    def chance(gram):
        if not gram:
            return 1 / 256
        below, context = chance(gram[1:]), totals.get(gram[:-1])
        v = counts[len(gram)][gram]
        return (v - discounts[len(gram)][min(v, 3)] + context["left"] * below) / context["n"] if context else below

    return chance


@pytest.mark.parametrize("block_bytes", [60, 8_000_000])
def test_perplexity_against_plain_kneser_ney(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(quality, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(quality, "SHARDS_PER_COPY", 3)
    texts = ["abracadabra", "a cat on a mat sat on a bat", "", "naïve Čapek", "zzzz", None, "a cat sat", "a cat sat", "mat " * 30]
    frame = spark.createDataFrame([(i, t, i / 2) for i, t in enumerate(texts)], "doc_id long, text string, `rows` double")
    trusted = spark.createDataFrame([(i,) for i in (0, 1, 2, 3, 3, 7, None, 99)], "doc_id long")
    chance = plain_kneser_ney([texts[i] for i in (0, 1, 2, 3, 7)])
    assert sum(chance(b"a ca" + bytes([w])) for w in range(256)) == pytest.approx(1)
    got = {r.doc_id: r for r in quality.with_perplexity(frame, trusted).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        s = b"\xff" * 4 + (text or "").encode() + b"\xff"
        logs = [math.log(chance(s[k - 4 : k + 1])) for k in range(4, len(s))]
        assert got[i].perplexity == pytest.approx(math.exp(-sum(logs) / len(logs)), rel=1e-4)
        assert got[i].text == text and got[i]["rows"] == i / 2


def test_quality_limits(spark, docs, rows, nothing):
    junk = spark.createDataFrame([(9000, "%%$ #@! " * 40, "s", "en", "x"), (9001, None, "s", None, "x")], docs.schema)
    verdicts = {r.doc_id: r.kept for r in quality.quality_verdicts(docs.union(junk), docs.where("length(text) > 200").select("doc_id")).collect()}
    assert not verdicts[9000] and verdicts[2004] and np.mean([verdicts[i] for i, t, _ in rows[:60] if len(t) > 200]) > 0.9
    assert quality.keep_good_texts(docs, nothing).count() == docs.count()  # nothing to judge by
    assert quality.quality_verdicts(docs.limit(0), nothing).count() == 0


def test_toxicity_of_unseen_misspellings(spark, nothing):
    rng = random.Random(2)
    seen, unseen = ("vrathok", "vrathoks", "vrathoky", "vrathoko"), ("vrathokk", "xvrathok", "vrathokz")
    text = lambda bad: prose(rng, 40) + (f" {rng.choice(bad)} " if bad else " ") + prose(rng, 40)
    table = [(k, text(seen if k % 2 else None), k % 2) for k in range(300)] + [(k, text(unseen if k % 2 else None), None) for k in range(300, 400)] + [(400, None, None), (401, "", None)]
    frame = spark.createDataFrame(table, "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.toxicity for r in toxicity.toxicity_scores(frame.drop("toxic"), frame.select("doc_id", "toxic")).collect()}
    assert np.mean([(scores[k] >= 0.5) == k % 2 for k in range(300, 400)]) > 0.95
    assert scores[400] < 0.5 and scores[401] < 0.5
    assert toxicity.toxicity_scores(nothing, frame.where("false")).count() == 0


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 3)  # many shards, merged in two passes
    rng = random.Random(3)
    table = [(k, [rng.choice((-0.5, 0.1, 0.26)) for _ in range(4)]) for k in range(120)]
    odd = [(200, None), (201, [float("nan")] * 4), (202, [None, 1.0, 1.0, 1.0]), (None, [1.0] * 4)]
    frame = spark.createDataFrame(table + odd, "vec_id long, embedding array<float>")
    whole = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in table}
    want = []
    for q in range(0, 120, 20):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:20]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, vector_search.nearest_vectors(frame, F.col("vec_id") % 20 == 0).collect())) == want
    assert vector_search.nearest_vectors(frame.where("false"), F.col("vec_id") % 20 == 0).count() == 0


def test_mixture(spark, nothing):
    rng = random.Random(4)
    table = [(k, " ".join(["w"] * rng.randint(1, 40)), rng.choice(("a", "a", "a", "b", "c", None))) for k in range(800)]
    frame = spark.createDataFrame([*table, (800, None, "d"), (801, "", "a")], "doc_id long, text string, source string")
    report = source_mixture.mixture_report(frame).collect()
    assert sorted(map(tuple, report)) == sorted(map(tuple, source_mixture.mixture_report(frame.repartition(7)).collect()))
    source = {i: s for i, _, s in table} | {800: "d", 801: "a"}
    size, taken, target = Counter(), Counter(), {}
    for r in report:
        size[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken <= 3 * r.size
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 20 and target[s] <= 3 * size[s] for s in target)
    mixed = source_mixture.mix_sources(frame)
    assert mixed.columns == frame.columns and mixed.select(F.sum(F.regexp_count("text", F.lit("w")))).first()[0] == sum(taken.values())
    assert source_mixture.mix_sources(nothing).count() == 0


@pytest.mark.parametrize("target", [3.0, 2.5, 1 - 1e-16])
def test_mixture_orders_a_small_part_of_a_source(spark, target):
    sized = spark.range(20_000).select(F.xxhash64("id").alias("draw"), F.lit(1.0).alias("source_size"), F.lit(target).alias("target"), F.lit(1.0).alias("weight"), F.lit(1.0).alias("mean_weight"))
    rank = source_mixture._draw(3)[1]
    assert sized.groupBy(source_mixture._bucket(rank)).count().agg(F.max("count")).first()[0] < 100


def test_conversations(spark, monkeypatch):
    monkeypatch.setattr(snapshots, "PART_TURNS", 2)
    logs = {1: "abc", 2: "ab", 3: "abcde", 4: "x", 5: "x", 6: "abd", 7: "b"}
    table = [(c, k, "user" if k % 2 == 0 else None, t) for c, ts in logs.items() for k, t in enumerate(ts)]
    frame = spark.createDataFrame([*table, table[0], (None, 0, "user", "lost"), (8, None, None, None)], "conv_id long, turn long, role string, text string")
    got = defaultdict(str)
    for r in snapshots.render_conversations(frame, "%s:%s ").orderBy("conv_id", "part").collect():
        got[r.conv_id] += r.text
    assert got == {3: "user:a unknown:b user:c unknown:d user:e ", 4: "user:x ", 6: "user:a unknown:b user:d ", 7: "user:b ", 8: "unknown: "}


def test_packing(docs, rows, nothing):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    own = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, f"{folder}/byte_bpe_50k.tiktoken").toPandas()
    want = Counter(tuple([*own.encode(t or "", add_special_tokens=False).ids, 1]) for i, t, _ in rows if i != 2005)
    once = pieces[pieces["doc_id"] != 2005].sort_values("start")
    assert Counter(tuple(np.frombuffer(b"".join(p["ids"]), "<u4").tolist()) for _, p in once.groupby("doc_id", dropna=False)) == want
    for _, part in pieces.sort_values("offset").groupby("sequence_id"):
        assert part["offset"].tolist() == (part["length"].cumsum() - part["length"]).tolist()
        total = int(part["length"].sum())
        assert total <= 2048 and total & (total - 1) == 0
    assert packing.pack_documents(nothing, f"{folder}/byte_bpe_50k.tiktoken").count() == 0


def test_packing_of_very_long_white_space(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    own = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    long = " " * 1_000_000
    texts = [f"one{long}two{long}", f"{long}\n.", "\u3000\t" * 60_000 + "x" * 200_000, "a word"]
    for text in texts:
        assert packing.encode_text(text, f"{folder}/byte_bpe_50k.tiktoken") == own.encode(text, add_special_tokens=False).ids
    frame = spark.createDataFrame([(k, t) for k, t in enumerate(texts[1:])], "doc_id long, text string")
    packed = packing.pack_documents(frame, f"{folder}/byte_bpe_50k.tiktoken").groupBy("doc_id").agg(F.sum("length").alias("n"))
    assert {r.doc_id: r.n for r in packed.collect()} == {k: len(own.encode(t, add_special_tokens=False).ids) + 1 for k, t in enumerate(texts[1:])}


def test_packing_of_end_marks():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    own = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for text in ("one<|endoftext|> two", "<|endoftext|><|endoftext|>", "one  <|endoftext|>  two <|endoftext", " " * 1_000_000 + "<|endoftext|> x"):
        assert packing.encode_text(text, f"{folder}/byte_bpe_50k.tiktoken") == own.encode(text, add_special_tokens=False).ids


def test_pages(spark):
    model = page_text.PageModel().train([page_text.page_blocks(p) for p in labelled_pages()])
    unseen = [page_text.page_blocks(p) for p in labelled_pages(100, seed=99)]
    right = [b.main == label for blocks in unseen for b, label in zip(blocks, model.article(blocks))]
    assert np.mean(right) > 0.98
    html = "<body><nav><a href='/'>Home</a></nav><article><h1>Caf&eacute;</h1><p>One &amp;\n two<br>three, and more of it.<p>Four <b>five</b> six seven.</article><script>var x='<p>no</p>'</script><footer>© Us</footer>"
    frame = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(frame).collect()}
    assert got == {1: "Café\n\nOne & two three, and more of it.\n\nFour five six seven.", 2: "", 3: ""}


@pytest.mark.parametrize("part", ["x <y ", "<y 'a ", "<!y ", "<a", '<p title="', "<div></p>", "<!-- ", "</div "])
def test_broken_pages_take_linear_time(part):
    start = time.process_time()
    blocks = page_text.page_blocks("<p>One.</p>" + part * (1_000_000 // len(part)))
    assert blocks[0].text == "One." and time.process_time() - start < 5


def test_tags_that_do_not_end():
    texts = lambda html: [b.text for b in page_text.page_blocks(html)]
    assert texts("<p>it's a <b so <i>it</i> is</p><p title='a'>two") == ["it's a it is", "two"]
    assert texts("<p title='a>b'>one</p><!-- two <p>three") == ["one"]
    assert texts("<p>one <two") == ["one <two"]
    assert texts("<p>1<script>if (a<b) '</script>2<p>3") == ["12", "3"]
