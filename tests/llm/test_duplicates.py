import hashlib
import re

import numpy as np
import pytest
import xxhash

from ledgerline.llm import exact_duplicates, simhash_duplicates
from ledgerline.llm.components import connected_components

from .texts import ODD, prose


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprint_matches_its_definition():
    for text in [t for _, t in ODD] + [prose(i, 5 * i) for i in range(12)]:
        assert simhash_duplicates.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("spread", [3, 64])
def test_gray_index_finds_the_components_of_all_pairs(spread):
    rng = np.random.default_rng(spread)
    base = rng.integers(0, 2**63, 6, np.uint64)
    prints = np.unique(base[rng.integers(0, 6, 700)] ^ (np.uint64(1) << rng.integers(0, spread, 700).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 700).astype(np.uint64)))
    index = simhash_duplicates.GrayIndex(np.zeros(len(prints), np.int64), prints)
    found = index.components(3)
    expected = np.arange(len(prints))
    near = np.bitwise_count(index.prints[:, None] ^ index.prints[None, :]) <= 3
    for _ in range(len(prints)):
        lowest = np.where(near, expected[None, :], len(prints)).min(axis=1)
        if (lowest == expected).all():
            break
        expected = lowest
    assert (found == expected).all()


def test_components_follow_long_chains(spark):
    links = [(i + 1, i) for i in range(60)] + [(200, 100), (200, 150), (150, 150), (200, 100)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(1, 61)} | {150: 100, 200: 100}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_of_odd_rows_and_copies(docs):
    rows = [*ODD, *[(100 + i, "Some LINE of words here") for i in range(50)], (99, "some line of words  here")]
    found = {}
    for r in simhash_duplicates.find_near_duplicates(docs(rows)).collect():
        found.setdefault(r.doc_id, set()).add((r.fingerprint, r.component_id))
    assert found[1] == found[2] == found[3] == {("0" * 16, 1)}
    assert found[6] == found[4] == found[None] and {c for _, c in found[4]} == {4}
    assert {c for i in range(99, 150) for _, c in found[i]} == {99}


def test_one_row_of_each_near_group_stays(docs):
    frame = docs([*ODD, (9, "Word")], ", row string, _id int")
    kept = simhash_duplicates.drop_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 7]


def test_exact_duplicates_of_odd_rows(docs):
    rows = [*ODD, (20, "two  words"), (19, "two\nwords"), (21, "two words ")]
    found = exact_duplicates.find_exact_duplicates(docs(rows).repartition(5)).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert (by_id[2].keep_id, by_id[2].group_size) == (1, 2)
    assert (by_id[3].keep_id, by_id[21].keep_id, by_id[20].keep_id) == (3, 21, 19)
    assert by_id[6].keep_id == by_id[None].keep_id == 4 and by_id[4].group_size == 4
    assert by_id[20].text_sha256 == hashlib.sha256(b"two words").hexdigest()
    assert sorted(r.doc_id for r in found if r.kept) == [1, 3, 4, 5, 7, 19, 21]


def test_runs_merge_over_several_rounds(docs, spark):
    frame = docs([(i, f"text {i % 7}") for i in range(400)]).repartition(37)
    rows = exact_duplicates.digest_runs(frame)
    from pyspark.sql import functions as F

    first = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "run").alias("first")
    leaves = exact_duplicates._merge(rows.select("run", "digest", first, F.lit(1).cast("long").alias("rows"), "size"))
    merged = exact_duplicates.merge_runs(leaves, fan_in=2).collect()
    assert sorted(r["first"].doc_id for r in merged) == list(range(7))
    assert sum(r.rows for r in merged) == 400


def test_one_row_of_each_text_stays_with_its_columns(docs):
    frame = docs([(5, "same", "en"), (5, "same", "en"), (None, "same"), (None, None), (None, "")], ", _digest int, row int")
    kept = exact_duplicates.drop_exact_duplicates(frame)
    assert kept.columns == frame.columns
    assert sorted((r.doc_id is None, r.text or "") for r in kept.collect()) == [(False, "same"), (True, "")]


def test_empty_tables(docs):
    assert exact_duplicates.find_exact_duplicates(docs([])).count() == 0
    assert exact_duplicates.drop_exact_duplicates(docs([])).count() == 0
    assert simhash_duplicates.find_near_duplicates(docs([])).count() == 0
    assert simhash_duplicates.drop_near_duplicates(docs([])).count() == 0
