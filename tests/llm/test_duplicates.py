"""Exact and near duplicates against plain versions."""

import itertools
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from starmart.llm import exact_dedup, simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, radius):
    """Smallest id reachable from each id, by comparing all pairs."""
    low = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= radius:
                low[a] = low[b] = min(low[a], low[b])
    return low


def test_near_duplicates_match_comparing_all_pairs(documents, odd_rows):
    random.seed(4)
    words = [f"w{i}" for i in range(400)]
    rows = [r for r in odd_rows if r[0] != 5]
    for k in range(12):
        base = [random.choice(words) for _ in range(300)]
        for c in range(4):
            text = list(base)
            for _ in range(c):
                text[random.randrange(300)] = random.choice(words)
            rows.append((100 + 10 * k + c, " ".join(text)))
    found = {r["doc_id"]: r for r in simhash.near_duplicates(documents(rows), tile_size=7).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows if i is not None}
    low = components(prints, 4)
    assert {i: (int(found[i]["fingerprint"], 16), found[i]["component_id"]) for i in prints} == {
        i: (prints[i], low[i]) for i in prints
    }
    assert any(low[i] != i and prints[low[i]] != prints[i] for i in prints)


def test_tile_links_report_a_forest_that_joins_all_near_fingerprints():
    random.seed(1)
    seeds = [random.getrandbits(64) for _ in range(6)]
    values = np.array([s ^ (1 << random.randrange(64)) ^ (1 << random.randrange(64)) for s in seeds for _ in range(20)], dtype=np.uint64)
    left, right = values[:50], values[50:]
    edges = [*simhash.tile_links(left, left, 4, True), *((a + 50, b + 50) for a, b in simhash.tile_links(right, right, 4, True)),
             *simhash.tile_links(left, right, 4, False)]
    assert len(edges) < 240
    label = list(range(120))
    for a, b in edges * 10:
        label[a] = label[b] = min(label[a], label[b])
    want = components(dict(enumerate(map(int, values))), 4)
    assert label == [want[i] for i in range(120)]


def test_one_near_duplicate_stays_and_empty_tables_work(documents):
    text = " ".join(f"w{i}" for i in range(500))
    docs = documents([(3, text), (1, text + " w9"), (2, "quite another text"), (None, text)])
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2]
    assert simhash.near_duplicates(documents([])).count() == 0


def test_rows_that_share_a_doc_id_are_judged_by_their_own_text(documents):
    text = " ".join(f"w{i}" for i in range(500))
    rows = [(1, text), (2, text + " w9"), (2, "quite another text"), (3, "a third text of its own"), (3, "one more"), (3, "one more")]
    kept = simhash.without_near_duplicates(documents(rows))
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == sorted([rows[0], *rows[2:5]])


def plain_groups(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    return groups


def test_exact_duplicates(documents, odd_rows):
    rows = [*odd_rows, (20, "a b"), (21, "a \n b"), (19, "a\tb"), (22, "a b "), (None, "a b")]
    found = exact_dedup.exact_duplicates(documents(rows)).collect()
    assert len(found) == len(rows)
    for text, ids in plain_groups(rows).items():
        keep = min((i for i in ids if i is not None), default=None)
        same = [r for r in found if r["doc_id"] in ids and r["keep_id"] == keep and r["group_size"] == len(ids)]
        assert len(same) == len(ids), text[:20]
        assert sum(r["kept"] for r in same) == 1


def test_equal_digests_of_different_texts_are_told_apart(documents):
    rows = [(i, f"text {i % 5}") for i in range(40)]
    found = exact_dedup.exact_duplicates(documents(rows), digest=lambda text: F.lit("same")).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in found} == {i: (i % 5, 8) for i in range(40)}


def test_state_goes_on_with_later_arrivals(spark, workdir):
    def deliver(number, ids):
        spark.createDataFrame([("d", i, "f", i) for i in ids], exact_dedup.RECORD).write.mode("append").parquet(f"{workdir}/inbox")
        exact_dedup.watch(spark, f"{workdir}/inbox", f"{workdir}/state", f"{workdir}/out")
        row = exact_dedup.entries(spark, f"{workdir}/out").first()
        return row["stays"]["doc_id"], row["copies"]

    assert deliver(0, [5, 7]) == (5, 2)
    assert deliver(1, [3]) == (3, 3)
    assert deliver(2, [9]) == (3, 4)


def test_rows_kept_have_all_columns(documents):
    docs = documents([(2, "a  b"), (1, "a b"), (1, "a b"), (3, None)])
    kept = exact_dedup.without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]
    assert exact_dedup.exact_duplicates(documents([])).count() == 0
