"""Importance resampling and whitening against plain calculations.  All texts are made up for the test."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from cartwheel.llm import importance, whitening


def test_checksums_of_spans():
    rng = np.random.default_rng(0)
    data = rng.integers(0, 256, 5000, dtype=np.uint8)
    begins = rng.integers(0, 2500, 300)
    sizes = np.concatenate([np.arange(1, 200), rng.integers(200, 2500, 101)])
    found = importance.span_checksums(data, begins, sizes)
    assert found.tolist() == [zlib.crc32(data[b : b + n].tobytes()) for b, n in zip(begins, sizes)]


def features(text, longest):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", bytes(c + 32 if 65 <= c < 91 else c for c in (text or "").encode()))
    runs = [b" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run) % importance.BUCKETS for run in runs]


def test_resampling(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choice("abÉ漢9") for _ in range(rng.randint(1, 40))) for _ in range(50)]
    texts = [" ,".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(150)]
    rows = [*enumerate(texts), (200, None), (201, ""), (202, "漢" * 3000), (203, "A-b " * 30)]
    target = [" ".join(rng.choices(vocabulary[:5], k=40)), None, ""]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"key": F.lit("mine"), "score": F.lit(1), "bytes": F.lit(2)})
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for longest in (1, 2):
        here, there = np.zeros(importance.BUCKETS), np.zeros(importance.BUCKETS)
        for counts, some in ((here, [t for _, t in rows]), (there, target)):
            for text in some:
                np.add.at(counts, features(text, longest)[1], 1)
        gains = [math.floor(1000 * math.log((t + 1) * (here.sum() + 10000) / ((s + 1) * (there.sum() + 10000)))) for s, t in zip(here, there)]
        expected = []
        for key, text in rows:
            words, found = features(text, longest)
            weight = sum(gains[b] for b in found) // len(found) if found else 0
            h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
            expected.append([key, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
        eligible = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], r[0]))
        for place, row in enumerate(eligible[: len(eligible) * 10 // 100], 1):
            row[5] = place
        got = importance.resample(docs.repartition(3), wanted, longest=longest).orderBy("doc_id").collect()
        assert [list(r) for r in got] == expected
    assert importance.resample(docs.limit(0), wanted.limit(0)).count() == 0


def test_whitening(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 12)) @ np.diag(np.arange(12, 0, -1)) + 5
    vectors[:, 11] = vectors[:, 0]  # one direction has no extent
    odd = [None, [], [1.0], [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)] + [(7, vectors[7].tolist())]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns({"key": F.lit(0), "vector": F.lit(0)})
    x = np.floor(1024 * np.array([v for i, v in rows if i < 1000])) + 100_000
    centred = x - x.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(x))
    for count in (3, 12):
        found = whitening.whiten(frame.repartition(3), components=count).collect()
        kept = min(count, 11)
        assert len(found) == len(x) * kept and max(r.identity_error for r in found) < 1e-9
        for row in found[:200]:
            at, direction = row.vec_id, -row.component
            assert math.isclose(abs(row.whitened), abs(centred[at] @ directions[:, direction]) / variances[direction] ** 0.5, rel_tol=1e-6, abs_tol=1e-7)
            assert math.isclose(row.explained, variances[direction] / variances.sum(), rel_tol=1e-9)
            whole = [int(v) for v in x[at]]
            assert row.deviation == sum((len(x) * v - int(s)) ** 2 for v, s in zip(whole, x.sum(axis=0)))
    assert whitening.whiten(frame.limit(0)).count() == 0
