"""The corpus operators against brute force, exact round trips and held-out accuracy, on small invented texts."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stressorlens.llm import exact_dedup, language, mixing, near_dedup, packing, quality, search, token_output, urls
from stressorlens.llm.fm_index import FMIndex
from stressorlens.llm.substring_dedup import match_lengths, remove_repeated_passages, symbol_words
from stressorlens.llm.tokens import chunks

DOCS = "doc_id long, text string, lang string, source string, content string, row int"


def prose(rng: random.Random, n: int, letters: str = "abcdefgh") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented texts: copies, near copies, shared passages, nulls, empty and long ones."""
    rng = random.Random(5)
    found: dict[int, str | None] = {0: None, 1: "", 2: " \n\t", 3: "one", 4: "one", 5: " o ne\n", 6: "é ß 漢字 🙂"}
    passage = prose(rng, 70)
    for i in range(10, 50):
        words = prose(rng, rng.randint(20, 300))
        found[i] = " ".join(words)
        if i % 4 == 0:
            found[100 + i] = found[i]
            words[len(words) // 2] = "changed"
            found[200 + i] = "\n".join(words)
        if i % 5 == 0:
            found[300 + i] = " ".join(words[:10] + passage + words[10:])
    found[400] = " ".join(prose(rng, 9000))
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    rows = [(i, t, None, None if i % 7 == 0 else f"s{i % 3}", "x", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_copies_group_by_text_without_white_space(docs, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups["".join((t or "").split())].append(i)
    rows = {r.doc_id: r for r in exact_dedup.copy_groups(docs).collect()}
    assert len(rows) == len(texts)
    for members in groups.values():
        keep = min(members, key=lambda i: (-len(texts[i] or ""), i))
        assert {(rows[i].keep_id, rows[i].group_size, rows[i].kept) for i in members} == {
            (keep, len(members), i == keep) for i in members}
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if r.kept}
    assert exact_dedup.copy_groups(docs.limit(0)).count() == 0


def test_near_duplicate_classes_equal_brute_force(docs, texts):
    sets = {i: {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} for i, t in texts.items() if (w := (t or "").split())}
    root = {i: i for i in texts}

    def find(i: int) -> int:
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert found == {i: find(i) for i in texts}
    assert sum(i != c for i, c in found.items()) > 10
    assert near_dedup.near_duplicate_classes(docs.limit(0)).count() == 0


def test_sketches_agree_as_often_as_weighted_sets():
    a, b = np.array([3.0, 1.0, 0.5, 2.0]), np.array([1.5, 1.0, 2.0, 0.25])
    items = np.arange(1, 5, dtype=np.uint64)
    sketch = near_dedup.dart_sketch(np.tile(items, 2), np.repeat([0, 1], 4), np.concatenate([a, b]), 4000)
    assert abs((sketch[0] == sketch[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_large_buckets_lose_no_link(spark, monkeypatch):
    rng = random.Random(1)
    base = prose(rng, 200)
    rows = []
    for i in range(40):
        words = list(base)
        words[rng.randrange(200)] = f"w{i}"
        rows.append((i, " ".join(words), None, None, "", 0))
    monkeypatch.setattr(near_dedup, "PART_SIZE", 7)
    found = near_dedup.near_duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.class_id for r in found} == {0}


def test_index_counts_patterns():
    text = np.array([1, 2, 3, 1, 2, 1, 2, 3, 0])
    index, patterns = FMIndex(text, 4, 3), np.array([[1, 2, 3], [2, 1, 2], [3, 3, 1]])
    low, high = index.ranges(patterns[:, 2])
    for column in (1, 0):
        low, high = index.extend(patterns[:, column], low, high)
    assert (high - low).tolist() == [2, 1, 0]


@pytest.mark.parametrize("window", [4, 10])
def test_match_lengths_equal_brute_force(window):
    rng = np.random.default_rng(3)
    shared = rng.integers(0, 50, 60)
    stretches = [np.concatenate([rng.integers(0, 3, 12), shared[rng.integers(0, 30):rng.integers(31, 60)], rng.integers(0, 3, 12)])
                 for _ in range(25)] + [np.zeros(80, int), np.zeros(95, int)]
    owners = rng.permutation(27) // 2
    step = symbol_words(window)
    known = [(owner, ",".join(map(str, s.tolist())) + ",") for s, owner in zip(stretches, owners, strict=True)]
    for s, owner, got in zip(stretches, owners, match_lengths(stretches, owners, window), strict=True):
        for end in range(len(s)):
            want = 0
            for size in range(window, min(end + 1, 2 * window) + 1, step):
                words = "," + ",".join(map(str, s[end + 1 - size:end + 1].tolist())) + ","
                if any(o < owner and words in "," + text for o, text in known):
                    want = size
            assert got[end] == want


@pytest.mark.parametrize("window", [7, 50])
def test_repeated_passages_equal_brute_force(docs, texts, window):
    first: dict[tuple, int] = {}
    expected = {}
    for i in sorted(texts):
        words = (texts[i] or "").split()
        covered = [False] * len(words)
        for j in range(len(words) - window + 1):
            if first.setdefault(tuple(words[j:j + window]), i) < i:
                covered[j:j + window] = [True] * window
        expected[i] = (len(words), sum(covered), " ".join(w for w, c in zip(words, covered, strict=True) if not c))
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(docs, window).collect()}
    assert found == expected
    assert sum(n for _, n, _ in expected.values()) > 500


def test_texts_that_share_an_id_stay_whole(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [(1, passage), (2, passage), (3, passage), (3, "short"), (4, "a " + passage), (4, "a " + passage), (None, passage)]
    df = spark.createDataFrame([(*r, None, None, "", 0) for r in rows], DOCS)
    found = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeated_passages(df, 10).collect())
    assert found == [(0, 30, 0), (1, 30, 0), (2, 30, 30), (3, 1, 0), (3, 30, 0), (4, 31, 30), (4, 31, 30)]


def test_packing_holds_each_token_once(docs, texts, tokenizer_path):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer_path)
    ids = {i: plain.encode(t or "", add_special_tokens=False).ids + [2] for i, t in texts.items()}
    rows = packing.pack_documents(docs, tokenizer_path, width=512).orderBy("sequence_id", "offset").collect()
    pieces, fill = defaultdict(dict), defaultdict(int)
    for r in rows:
        own = np.frombuffer(r.ids, "<u4").tolist()
        assert (len(own), zlib.crc32(r.ids), r.offset) == (r.length, r.ids_crc32, fill[r.sequence_id])
        assert r.doc_tokens == len(ids[r.doc_id])
        fill[r.sequence_id] += r.length
        pieces[r.doc_id][r.start] = own
    assert {i: [x for s in sorted(p) for x in p[s]] for i, p in pieces.items()} == ids
    assert all(n <= 512 and n & (n - 1) == 0 for n in fill.values())


def test_packing_needs_no_padding(docs, tokenizer_path):
    for partitions in (1, 40):
        lengths = defaultdict(int)
        for r in packing.pack_documents(docs.repartition(partitions), tokenizer_path, width=512, with_ids=False).collect():
            assert r.ids is None and r.offset == lengths[r.sequence_id]
            lengths[r.sequence_id] += r.length
        assert all(n <= 512 and n & (n - 1) == 0 for n in lengths.values())
    assert packing.pack_documents(docs.limit(0), tokenizer_path).count() == 0


def test_token_matrices_restore_all_documents(docs, texts, tokenizer_path):
    parts, real = defaultdict(dict), 0
    for r in token_output.token_matrices(docs, tokenizer_path, width=256).collect():
        ids, positions = np.frombuffer(r.input_ids, "<i4"), np.frombuffer(r.position_ids, "<i4")
        assert len(ids) == len(positions) == 256 and r.cu_seqlens[-1] == r.n_tokens
        real += r.n_tokens
        for doc_id, start, a, b in zip(r.doc_ids, r.starts, r.cu_seqlens, r.cu_seqlens[1:], strict=False):
            parts[doc_id][start] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer_path)
    for i, t in texts.items():
        assert [x for s in sorted(parts[i]) for x in parts[i][s]] == plain.encode(t or "", add_special_tokens=False).ids + [2]


def test_best_fit_takes_the_fullest_window():
    assert token_output.best_fit_decreasing([6, 5, 4, 4, 1], 10) == [[0, 2], [1, 3, 4]]


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.integers(-3, 4, 8) / 4 for i in range(300)}
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(900, None), (901, [1.0] * 7 + [None]), (902, [float("nan")] * 8)]
    rows.append(rows[20])
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in search.top_k(df, F.col("vec_id") % 20 == 0, k=5, block_size=16).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    whole = {i: np.floor(v * 64).astype(int) for i, v in vectors.items()}
    for q in range(0, 300, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert found[q] == [(i, -s) for s, i in best]
    assert search.top_k(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    sizes = {"a": 300, "b": 3000, "c": 500, None: 200}
    rows = [(n, s, rng.randint(1, 9)) for n, s in enumerate(s for s, k in sizes.items() for _ in range(k))]
    df = spark.createDataFrame(rows, "doc_id long, source string, words int")
    mix = mixing.mix_sources(df, F.col("words")).collect()
    assert len(mix) == len(rows) and sorted(mix) == sorted(mixing.mix_sources(df.repartition(5), F.col("words")).collect())
    total, targets = sum(r.size for r in mix), {r.source: r.target for r in mix}
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-6 * total
    for source, target in targets.items():
        own = [r for r in mix if r.source == source]
        assert own[0].source_size == sum(r.size for r in own) and target <= 2 * own[0].source_size
        assert abs(sum(r.taken for r in own) - target) <= 5 and all(r.taken <= 2 * r.size for r in own)
    # Sources a and None (weights 3 and 3) and c (weight 2) reach their caps; b gets what is left.
    assert {s for s, t in targets.items() if t == 2 * sum(r.size for r in mix if r.source == s)} == {"a", "c", None}
    repeated = mixing.repeat_documents(df, df.select("doc_id", F.lit(2).alias("times")))
    assert repeated.columns == df.columns and repeated.count() == 2 * len(rows)


def test_chunks_bound_bytes_and_rows():
    texts = pa.array([b"aaaa", None, b"", b"bb", b"c" * 50, b"d"], pa.binary())
    assert [(c.start, c.stop) for c in chunks(texts, 6)] == [(0, 4), (4, 5), (5, 6)]
    assert [(c.start, c.stop) for c in chunks(texts, 6, 3)] == [(0, 3), (3, 4), (4, 5), (5, 6)]


def test_language_of_unseen_texts(spark):
    rng = random.Random(4)
    alphabets = {"aa": "abcdefgh", "bb": "efghijklmn", "cc": "éèêopqr"}
    rows = [(i, " ".join(prose(rng, 60, alphabets[lang])), lang) for i, lang in enumerate(list(alphabets) * 60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(df.where("doc_id < 120"))
    odd = spark.createDataFrame([(900, None, None), (901, "12 !?", None), (902, "", None)], df.schema)
    found = {r.doc_id: r for r in language.identify_languages(df.where("doc_id >= 120").union(odd), model).collect()}
    assert all(found[i].lang_pred == lang and 0 < found[i].score <= 1 for i, _, lang in rows[120:])
    assert {(found[i].lang_pred, found[i].score) for i in (900, 901, 902)} == {("und", 0.0)}
    empty = language.fit_languages(df.limit(0))
    assert {r.lang_pred for r in language.identify_languages(df.limit(2), empty).collect()} == {"und"}


def test_quality_of_unseen_texts(spark):
    rng = random.Random(6)
    rows = []
    for i in range(300):
        words = prose(rng, rng.randint(20, 200))
        rows.append((i, " ".join(words if i % 2 else [w + "***" for w in words]), i % 2))
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(df, df.where("doc_id < 200").select("doc_id", "quality"))
    odd = spark.createDataFrame([(900, None, None), (901, "", None)], df.schema)
    found = {r.doc_id: r.score for r in quality.score_quality(df.union(odd), model).collect()}
    assert all((found[i] >= 0.5) == bool(q) for i, _, q in rows[200:])
    assert 0 <= found[900] == found[901] <= 1


def test_url_rules_and_templates(spark):
    urls_and_rules = [
        ("https://Shop.Example.COM/en/1?x#y", "example.com/en/", "block"), ("http://www.example.com/en/1", "www.example.com/en/", "allow"),
        ("http://a.com/x", "com/", "allow"), ("http://a.net/es/1", "net/es/", "block"), ("http://telecom/x", None, "allow"),
        ("http://a.com", None, "allow"), (None, None, "allow"), ("no address", None, "allow")]
    pages = spark.createDataFrame([(i, u) for i, (u, _, _) in enumerate(urls_and_rules)], "page_id long, url string")
    found = {r.page_id: r for r in urls.judge_urls(pages, ["com/", "www.example.com/en/"],
                                                   ["example.com/en/", "net/es/"]).collect()}
    assert [(found[i].rule, found[i].verdict) for i in range(8)] == [(r, v) for _, r, v in urls_and_rules]
    assert (found[0].host, found[0].path, found[6].host, found[7].path) == ("shop.example.com", "/en/1", "", "")


def test_unlabelled_pages_follow_their_template(spark):
    rows = [(f"/{part}/{i}.html", None if i % 3 == 0 else part == "ads") for part in ("ads", "news") for i in range(60)]
    pages = spark.createDataFrame([("h", p, b) for p, b in rows], "host string, path string, blocked boolean")
    found = {r.path: r.template for r in urls.path_templates(pages).collect()}
    assert set(found.values()) == {"/ads/*.html", "/news/*.html"}


def test_rare_sections_are_judged_apart_from_blocked_ones(spark):
    names = ["es", "fr", *(f"part{i}" for i in range(78))]
    many = [f"http://big.net/{name}/{i}" for name in names for i in range(100)]
    few = [f"http://small.net/{name}/1" for name in ("es", "fr", "de")]
    single = [f"http://slugs.net/{name}/" for name in names]
    pages = spark.createDataFrame(list(enumerate(many + few + single)), "page_id long, url string")
    found = urls.judge_urls(pages, [], ["net/es/", "net/fr/"]).collect()
    assert len(found) == len(many + few + single)
    assert {r.path.split("/")[1] for r in found if r.verdict == "block"} == {"es", "fr"}
    assert {r.verdict for r in found if r.path.split("/")[1] in ("es", "fr")} == {"block"}
    assert {r.template for r in found if r.host == "big.net"} == {"/es#2/*", *(f"/{name}/*" for name in names[2:])}


@pytest.mark.parametrize("rules", [["a.org/*/"], ["a.org/*/", "a.org/b/"]])
def test_a_star_in_a_path_is_no_wildcard(spark, rules):
    paths = [f"/{part}/{i}" for part in ("*", "b") for i in range(3)] + [f"/{i}/{i % 3}" for i in range(100)]
    pages = spark.createDataFrame([(i, f"http://a.org{path}") for i, path in enumerate(paths)], "page_id long, url string")
    found = urls.judge_urls(pages, [], rules).collect()
    assert sorted(r.page_id for r in found) == list(range(len(paths)))
    assert sorted(r.page_id for r in found if r.verdict == "block") == list(range(3 * len(rules)))


def test_blocked_ids_speak_for_the_others(spark):
    pages = spark.createDataFrame([(i, f"http://a.org/{part}/{i}") for i in range(40) for part in ("p", "q")],
                                  "page_id long, url string")
    found = urls.judge_urls(pages, [], [f"a.org/p/{i}" for i in range(10, 30)]).collect()
    assert {(r.path[1], r.verdict) for r in found} == {("p", "block"), ("q", "allow")}


def test_rules_may_name_deep_sections(spark):
    paths = [f"/a/b/c/{part}/{i}/x" for part in ("d/es", "d/de", "e") for i in range(20)] + ["/a/b/c", "/a", "/z/b/c/d/e/f"]
    pages = spark.createDataFrame([(i, f"http://a.org{path}") for i, path in enumerate(paths)], "page_id long, url string")
    found = {r.path: (r.verdict, r.template) for r in urls.judge_urls(pages, [], ["a.org/a/b/c/d/es/"]).collect()}
    assert len(found) == len(paths)
    assert {path for path, (verdict, _) in found.items() if verdict == "block"} == set(paths[:20])
    assert [found[paths[i]][1] for i in (0, 20, 40, 60, 61, 62)] == [
        "/a/b/c/d/es/**", "/a/b/c/d/de/**", "/a/b/c/e/**", "/a/b/c", "/a", "/z/b/c/**"]
