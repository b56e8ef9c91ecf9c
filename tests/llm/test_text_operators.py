"""Text operators on small made-up rows, against brute-force versions and exact round trips."""

import base64
import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import Observation
from pyspark.sql import functions as F

from lendmart.llm import bpe, embedding_dedup, exact_dedup, lm_scoring, mixing, quality, queries, simhash, toxicity, url_filter, warc
from lendmart.llm.lexicon import FuzzyTrie, edits_allowed
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, source string, size string, _id string"  # the last two clash with working names
#: Made-up texts: missing, empty, blank, repeated, near copies, odd characters, and one long text.
TEXTS = [
    None, "", " \t\n", "One two three four", "one TWO three four", "One two three four", "Ärger über Öl", "ärger über öl",
    "can't  stop\n\n\n 12345 ½ ²x   tab\tend  ", "日本語 텍스트 🙂🙂 !?", "nul \x00 byte", "a b", "word " * 60_000,
    " ".join(f"w{i}" for i in range(300)), " ".join(f"w{i}" for i in range(299)) + " x",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b", "ä"][i % 4], "s", "i") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text):
    return (text or "").encode().lower()  # bytes: A-Z only


def test_exact_duplicates(docs, nothing):
    groups = {}
    for i, t in enumerate(TEXTS):
        groups.setdefault(_lower(t), []).append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g}
    got = {r[0]: tuple(r[1:]) for r in exact_dedup.exact_duplicates(docs, digest_all=True).collect()}
    assert got == want
    lazy = {r[0]: tuple(r[1:4]) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert lazy == {i: w[:3] for i, w in want.items()}
    assert exact_dedup.exact_duplicates(nothing).isEmpty()


def _simhash(text):
    words = _lower(text).split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_duplicates(docs, nothing):
    prints = [_simhash(t) for t in TEXTS]
    groups = list(range(len(TEXTS)))
    for _ in TEXTS:
        groups = [min(g for g, q in zip(groups, prints) if (p ^ q).bit_count() <= 2) for p in prints]
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.simhash_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, groups))}
    assert simhash.simhash_duplicates(nothing).isEmpty()


@pytest.mark.parametrize("max_bits", range(5))
def test_anchor_links_connect_exactly_the_near_fingerprints(spark, max_bits):
    rng = random.Random(3)
    prints = {0, 2**64 - 1} | {1 << 63 | rng.getrandbits(63) for _ in range(5)}
    for _ in range(60):
        prints.add(rng.choice(sorted(prints)) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) ^ (rng.random() < 0.3) << rng.randrange(64))
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    frame = spark.createDataFrame([(signed(p),) for p in prints], "print long")
    edges = [(r["u"] % 2**64, r["v"] % 2**64) for r in simhash.anchor_links(frame, max_bits).collect()]
    assert all((u ^ v).bit_count() <= max_bits for u, v in edges)

    def groups(links):
        root = {p: p for p in prints}
        for _ in prints:
            for u, v in links:
                root[u] = root[v] = min(root[u], root[v])
        return root

    assert groups(edges) == groups([(p, q) for p in prints for q in prints if (p ^ q).bit_count() <= max_bits])


def test_encoding_equals_the_tokenizer_and_decodes_exactly(docs, nothing):
    ranks = bpe.read_ranks()
    encoder = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(TEXTS)))
    for r in rows:
        text = TEXTS[r["doc_id"]] or ""
        assert r["ids"] == encoder.encode_ordinary(text) and bytes(r["bytes"]) == text.encode()
    assert bpe.encode(nothing, ranks).isEmpty()


def test_byte_planes_round_trip():
    for values in ([], [0], [255, 256, 65_535, 65_536, 2**31], list(range(0, 10**6, 997))):
        assert bpe._from_planes(bpe._planes(np.array(values, np.int64))).tolist() == values


def test_mix_meets_targets_and_is_repeatable(spark, docs, nothing):
    rng = random.Random(1)
    rows = [(i, "w " * rng.choice([1, 5, 5, 5, 40, 300]), rng.choice([None, "a", "b", "b", "b", "c", "é"]), "s", "i") for i in range(600)]
    got = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).toPandas()
    again = mixing.mix_sources(spark.createDataFrame(rows[::-1], SCHEMA)).toPandas()
    assert got.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    source = {r[0]: r[2] for r in rows}
    sums = {}
    for r in got.itertuples():
        assert r.taken in (0, r.size, 2 * r.size)
        total = sums.setdefault(source[r.doc_id], [0, 0, r.target, r.source_size])
        total[0] += r.size
        total[1] += r.taken
    # Targets by hand: weights 5, 2, 1, 5, 2 for a, b, c, é, none; the excess over twice the size is shared again.
    sizes = {s: v[0] for s, v in sums.items()}
    weight, budget, targets = dict(zip(["a", "b", "c", "é", None], [5, 2, 1, 5, 2])), 1.5 * sum(sizes.values()), {}
    while True:
        free = [s for s in weight if s not in targets]
        level = (budget - sum(targets.values())) / sum(weight[s] for s in free)
        over = [s for s in free if weight[s] * level > 2 * sizes[s]]
        if not over:
            targets |= {s: weight[s] * level for s in free}
            break
        targets |= {s: 2.0 * sizes[s] for s in over}
    for s, (size, taken, target, stated) in sums.items():
        assert stated == size and target == pytest.approx(targets[s]) and abs(taken - target) <= 1
    assert mixing.mix_sources(docs).count() == len(TEXTS) and mixing.mix_sources(nothing).isEmpty()


@pytest.mark.parametrize("lengths, target, want", [([500_000, 450_000, 300_000], 700_000, 500_000), ([200] * 5 + [300] * 5, 1100, 1100), ([7] * 9, 150, 147)])
def test_no_subset_of_lengths_comes_nearer(lengths, target, want):
    fitted = mixing.fit_lengths(list(Counter(lengths).items()), target)
    assert sum(size * (passes * lengths.count(size) + extra) for size, passes, extra in fitted) == want


def test_large_budgets_are_met_exactly():
    rng = random.Random(8)
    counts = Counter(rng.choice([30, 300, 3000]) + rng.randrange(900) for _ in range(100_000))
    for share in (0.1, 0.77, 1.3):
        target = int(share * sum(s * n for s, n in counts.items()))
        fitted = mixing.fit_lengths(list(counts.items()), target)
        assert sum(size * (passes * counts[size] + extra) for size, passes, extra in fitted) == target
        assert all(0 <= extra <= counts[size] for size, _, extra in fitted)


def test_archives_round_trip(spark, tmp_path):
    # Made-up pages: missing, empty and repeated payloads, record marks inside a payload, several segments.
    html = [None, "", "<p>x</p>", "<p>x</p>", "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n", "é" * 100_000, None]
    pages = spark.createDataFrame([(i, f"http://h/{i} ü" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "archives"))
    rows = {r["record_id"]: r for r in warc.read_pages(spark, str(tmp_path / "archives")).collect()}
    assert len(rows) == len(html)
    for i, h in enumerate(html):
        data, r = (h or "").encode(), rows[f"<urn:page:{i}>"]
        last = max(j for j, other in enumerate(html) if (other or "") == (h or ""))
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r["type"], r["refers_to"]) == (("response", None) if i == last else ("revisit", f"<urn:page:{last}>"))
        assert r["payload"] is None if i != last else bytes(r["payload"]) == data
    assert warc._payload([b"HTTP/1.1 200 OK\r\n\r\nab"], "99") == (None, None, None)


def test_archives_hold_a_record_for_every_row(spark, tmp_path):
    # Made-up pages: a repeated id with equal and with different long payloads, and pages without an id.
    long, other = "x" * 150_000, "y" * 150_000
    html = [(1, "<p>a</p>"), (1, "<p>a</p>"), (1, long), (1, other), (2, long), (None, "<p>b</p>"), (None, "<p>b</p>"), (None, other), (None, None)]
    pages = spark.createDataFrame([(i, "http://h/", h) for i, h in html], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "archives"))
    rows = warc.read_pages(spark, str(tmp_path / "archives")).collect()
    digest = lambda h: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()
    assert sorted((r["payload_bytes"], r["payload_digest"]) for r in rows) == sorted((len(h or ""), digest(h)) for _, h in html)
    responses = {r["record_id"]: r["payload_digest"] for r in rows if r["type"] == "response"}
    assert len({r["record_id"] for r in rows}) == len(html) and len(responses) == len({h for _, h in html})
    assert all(responses[r["refers_to"]] == r["payload_digest"] for r in rows if r["type"] == "revisit")


def test_url_rules_and_model(spark):
    # A session that has counted rows during a write can still judge.
    counted = Observation()
    spark.range(3).observe(counted, F.count(F.lit(1)).alias("rows")).collect()
    assert counted.get == {"rows": 3}
    # Made-up addresses.
    urls = ["http://A.Example.NET/en/1?q", "https://x.net/de/", "http://example.com/de/1", "ftp://b.org/fr/x#y", "http://notnet/en/", None, "no scheme",
            "http://cheap-pills.example.com/en/12", "http://www.thering.example.org/en/77", "http://net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: tuple(r[1:]) for r in url_filter.judge_urls(pages, url_filter.train(url_filter.labelled_urls(spark))).collect()}
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow") and got[1] == ("x.net", "/de/", "net/", "block")
    assert got[2][2:] == ("example.com/de/", "block") and got[3] == ("b.org", "/fr/x", "org/fr/", "allow")
    assert [got[i][2] for i in (4, 5, 6, 9)] == [None] * 4 and got[5][:2] == got[6][:2] == ("", "")
    assert got[7][3] == "block" and got[8][3] == "allow"


def _edits(a, b):
    """Letters to insert, drop, replace or swap with their neighbour, each touched once."""
    rows = [list(range(len(b) + 1))]
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, rows[-1][j] + 1, rows[-1][j - 1] + (x != y)))
            if i > 1 and j > 1 and x == b[j - 2] and a[i - 2] == y:
                row[j] = min(row[j], rows[i - 2][j - 2] + 1)
        rows.append(row)
    return rows[-1][-1]


def test_fuzzy_trie_against_edit_distance():
    rng = random.Random(6)
    word = lambda low, high: "".join(rng.choice("abc") for _ in range(rng.randint(low, high)))
    terms, stems = {word(3, 10) for _ in range(12)}, {word(6, 8) for _ in range(4)}

    def begins(w, stem):
        """Whether some beginning of the word is the stem but for one edit before its last letter, or a swap of the last two."""
        return any(
            (w[i - 1] == stem[-1] and _edits(w[: i - 1], stem[:-1]) <= 1) or (i > 1 and w[i - 2 : i] == stem[-1] + stem[-2] and w[: i - 2] == stem[:-2])
            for i in range(1, len(w) + 1)
        )

    trie, found = FuzzyTrie(terms, stems), 0
    for w in [word(0, 12) for _ in range(6000)]:
        want = any(_edits(w, t) <= edits_allowed(t) for t in terms) or any(begins(w, s) for s in stems)
        assert trie.matches(w) == want, w
        found += want
    assert 100 < found < 5900
    trie = FuzzyTrie(["idiot", "worthless", "pig"], ["grumbl"])
    yes = ["idiot", "idoit", "diot", "1diot", "ldiot", "odiot", "wortless", "wrthlss", "pig", "grumbling", "grumlbing", "gumbling"]
    no = ["", "i", "idt", "pi", "pigs", "wthlss", "id", "grumbach", "grum", "grumpy"]
    assert [w for w in yes if not trie.matches(w)] == [] and [w for w in no if trie.matches(w)] == []


def test_toxicity_tells_quotation_from_abuse(spark, docs):
    model = toxicity.train(spark.createDataFrame([], "text string, label int"))
    matcher = toxicity.Matcher(model.stems, model.ordinary)
    assert matcher.counts("You stupid idiot, you idoit") == [2, 0, 1, 0]
    assert matcher.counts('They wrote "idiot" on the wall') == [0, 1, 0, 0]
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    assert len(scores) == len(TEXTS) and all(0 <= s < 0.5 for s in scores.values())


def test_classifiers_on_held_out_documents(spark):
    root = data_dir("sf0.1")
    labels = {r["doc_id"]: r for r in queries.read_table(spark, root, "labels").collect()}
    for query, name, least in ((queries.quality_scores, "quality", 0.97), (queries.toxicity_scores, "toxic", 0.95)):
        rows = [r for r in query(spark, root).collect() if r["held_out"] and r["doc_id"] in labels]
        assert np.mean([r["predicted"] == labels[r["doc_id"]][name] for r in rows]) >= least


def test_language_model_prefers_the_target(spark, nothing):
    rows = [(i, ("red green blue " if i % 2 else "north south east ") * 20, None, "s", "i") for i in range(40)] + [(40, None, None, "s", "i")]
    docs = spark.createDataFrame(rows, SCHEMA)
    counts = lm_scoring.count_models(docs, docs.where("doc_id % 4 = 1"))
    scores = {r["doc_id"]: r["score"] for r in lm_scoring.score(docs, counts).collect()}
    assert min(scores[i] for i in range(1, 40, 2)) > 0 > max(scores[i] for i in range(0, 40, 2)) and scores[40] == 0
    assert all(r["score"] == 0 for r in lm_scoring.score(docs, lm_scoring.count_models(docs, nothing)).collect())


def test_language_model_counts_every_word_and_pair_by_itself(spark, monkeypatch):
    # Made-up words, more than 16 bits can tell apart; short ones whose hashes are alike; a missing and a repeated id.
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randrange(150_000)}" for _ in range(3000)) for _ in range(60)] + ["a d b a c c d a e b"] * 2 + ["b a a d"]
    rows = [(None if i == 7 else 60 if i == 61 else i, t) for i, t in enumerate(texts)]
    words, pairs, sizes = [Counter(), Counter()], [Counter(), Counter()], [0, 0]
    for i, t in rows:
        found = t.split()
        for which in (0, 1) if i is not None and i % 3 == 0 else (1,):
            words[which].update(found)
            pairs[which].update(zip(found, found[1:]))
            sizes[which] += len(found)

    def expected(counted):
        """Scores by the counts of all texts, less each text's own where it was counted."""
        want = []
        for i, t in rows:
            found, gains = t.split(), []
            mine = (counted and i is not None and i % 3 == 0, counted)
            own, own_pairs, left = Counter(found), Counter(zip(found, found[1:])), [s - m * len(found) for s, m in zip(sizes, mine)]
            for a, b in zip(found, found[1:]):
                logs = []
                for which, scale in enumerate((1, left[0] / left[1])):
                    pair = pairs[which][a, b] - mine[which] * own_pairs[a, b]
                    before, word = (words[which][w] - mine[which] * own[w] for w in (a, b))
                    alone = (word * scale + 0.5) / (left[0] + 0.5 * len(words[1]))
                    logs.append(math.log(0.6 * pair / max(before, 1) + 0.4 * alone))
                gains.append(logs[0] - logs[1])
            want.append((-1 if i is None else i, len(found), sum(gains) / len(gains)))
        return sorted(want)

    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 200_000, raising=False)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    counts = lm_scoring.count_models(docs, docs.where("doc_id % 3 = 0"))
    for some, counted in ((docs, True), (docs.where("doc_id >= 50"), True), (docs.where("doc_id >= 50"), False)):
        scores = lm_scoring.score(some, counts, counted=counted).collect()
        got = sorted((-1 if r["doc_id"] is None else r["doc_id"], r["tokens"], r["score"]) for r in scores)
        assert np.allclose(got, expected(counted)[-len(got) :], atol=1e-9) and len(got) == some.count()


def test_a_single_target_document_cannot_vouch_for_itself(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, "four five six"), (3, None)], "doc_id long, text string")
    counts = lm_scoring.count_models(docs, docs.where("doc_id = 1"))
    scores = {r["doc_id"]: r["score"] for r in lm_scoring.score(docs, counts).collect()}
    assert scores == {1: 0, 2: 0, 3: 0}


def test_embedding_links_against_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((700, 16))
    near = base[:300] + rng.standard_normal((300, 16)) * rng.uniform(0.05, 0.45, (300, 1))
    vectors = [*np.concatenate((base, near, base[:3], base[:1] * 7)).tolist(), None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    frame = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, links int")
    usable = np.array(vectors[:1004])
    unit = usable / np.linalg.norm(usable, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    root = np.arange(len(unit))
    for _ in range(50):
        root = np.where(linked, root[None, :], len(unit)).min(axis=1)
    got = {r["vec_id"]: tuple(r[1:]) for r in embedding_dedup.embedding_duplicates(frame).collect()}
    want = {i: (int(linked[i].sum()) - 1, int(root[i]), bool(root[i] == i)) for i in range(len(unit))}
    want |= {i: (0, i, True) for i in range(1004, len(vectors))}
    assert sum(got[i] != want[i] for i in want) <= 3 and len(got) == len(vectors)


def test_full_blocks_lose_no_more_pairs_than_the_recall_allows():
    # Made-up vectors: 1,024 pairs a block, just above the threshold.
    lost, blocks = 0, 6
    for seed in range(blocks):
        rng = np.random.default_rng(seed)
        one, other = rng.standard_normal((2, 1024, 64))
        one /= np.linalg.norm(one, axis=1, keepdims=True)
        other -= (other * one).sum(axis=1, keepdims=True) * one
        other /= np.linalg.norm(other, axis=1, keepdims=True)
        cosine = rng.uniform(0.9501, 0.96, (1024, 1))
        vectors = np.concatenate((one, cosine * one + np.sqrt(1 - cosine**2) * other))
        same = {name: np.zeros(2048, np.int64) for name in ("table", "block", "left", "right")}
        table = pa.table({"id": np.arange(2048), "vector": list(vectors), "copies": np.ones(2048, np.int64), "cells": [[0]] * 2048, **same})
        lost += 2048 - embedding_dedup._count_links(0.95, embedding_dedup.RECALL)(table).num_rows
    assert lost / (2048 * blocks) <= 2 * (1 - embedding_dedup.RECALL)
