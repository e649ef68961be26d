import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest

from ledgerline.llm import repeated_passages

from .texts import ODD, prose


def plain_removal(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 399):
            if seen[d[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(d), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()


@pytest.mark.parametrize("shard_runs", [1, 2000])
def test_removal_matches_brute_force(docs, monkeypatch, shard_runs):
    monkeypatch.setattr(repeated_passages, "_SHARD_RUNS", shard_runs)
    shared = prose(1, 130)
    texts = [t for _, t in ODD if t != "word"] + [
        shared, prose(2, 40) + shared, shared[3:] + prose(3, 200), shared[100:560] + prose(4, 9), "x" * 900,
        (prose(5, 50)[:273]) * 4, prose(6, 300), prose(6, 300), prose(7, 90)[:399], prose(7, 90)[:400] + "é" + prose(7, 90)[:400],
    ]
    found = repeated_passages.remove_repeats(docs(list(enumerate(texts)))).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found}
    assert got == dict(enumerate(plain_removal(texts)))


def test_suffix_array_is_sorted():
    import numpy as np

    for data in (b"", b"a", b"banana" * 9, prose(8, 60, "ab").encode()):
        order = repeated_passages.suffix_array(np.frombuffer(data, np.uint8)).tolist()
        assert order == sorted(range(len(data)), key=lambda i: data[i:])
