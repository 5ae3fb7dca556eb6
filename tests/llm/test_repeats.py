"""Removal of repeated text against brute force.  All texts are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from cartwheel.llm import line_dedup, suffix_dedup


def passages(rng, n):
    """Texts of a few shared sentences, some of them long."""
    sentences = [" ".join("".join(rng.choice("abcé漢") for _ in range(rng.randint(1, 7))) for _ in range(rng.choice([2, 5, 9, 60]))) for _ in range(12)]
    return ["".join(rng.choice(sentences) + rng.choice([". ", "!\n", "\n", "? "]) for _ in range(rng.randint(0, 9))) for _ in range(n)]


def named_like_inner_columns(spark, rows, names):
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.withColumns({name: F.lit(f"mine {name}") for name in names})


def without_strings(texts, window):
    """Kept bytes and number of runs, for {key: bytes}."""
    first = {}
    for key in sorted(texts):
        for i in range(len(texts[key]) - window + 1):
            first.setdefault(texts[key][i : i + window], key)
    for key, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if first[text[i : i + window]] < key:
                gone[i : i + window] = b"\1" * window
        yield key, bytes(c for c, g in zip(text, gone) if not g), len(re.findall(b"\1+", bytes(gone)))


def test_repeated_strings(spark, monkeypatch):
    rng = random.Random(1)
    rows = [*enumerate(passages(rng, 60)), (100, None), (101, ""), (102, "x" * 49), (103, "x" * 400), (104, "x" * 50), (-5, "x" * 60)]
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 700)  # texts fall into several blocks
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", 3000)
    monkeypatch.setattr(suffix_dedup, "SORTED_AT_ONCE", 500)
    names = ["row", "KEY", "version", "bytes", "spans", "cut", "kept", "N_bytes", "begin"]
    docs = named_like_inner_columns(spark, [*rows, (None, "x" * 80), (103, "x" * 400)], names).repartition(3)
    for window in (50, 12):
        found = suffix_dedup.drop_repeated_strings(docs, window=window)
        assert found.columns == ["doc_id", "text", "row", "KEY", "version", "bytes", "spans", "cut", "begin", "n_bytes", "n_removed", "n_spans", "kept"]
        by_id = {r.doc_id: r for r in found.collect()}
        assert found.count() == len(rows) + 2 and by_id[None].n_removed == 0 and by_id[3].KEY == "mine KEY"
        for key, kept, runs in without_strings({k: (t or "").encode() for k, t in rows}, window):
            got = by_id[key]
            assert (bytes(got.kept), got.n_spans, got.n_bytes - got.n_removed) == (kept, runs, len(kept))
    assert suffix_dedup.drop_repeated_strings(docs.limit(0)).count() == 0


def covered_parts(texts):
    """Numbers of parts that repeat an earlier window, for [(key, text)] by rising key."""
    seen, gone = {}, {}
    for key, text in texts:
        parts = [p.strip(line_dedup.BLANK) for p in re.split(r"(?<=\n)|(?<=[.!?][\x20\t])|(?<=[。！？])(?!\n)", text)]
        gone[key] = set()
        for i in range(len(parts)):
            for size in (1, 2, 3):
                window = tuple(parts[i : i + size])
                if len(window) < size or (size < 3 and sum(len(p.split()) for p in window) < 50):
                    continue
                at_key, at = seen.setdefault(window, (key, i))
                if (at_key, at) != (key, i):
                    gone[key] |= set(range(max(i, at + size) if at_key == key else i, i + size))
    return gone


def test_repeated_lines(spark, monkeypatch):
    rng = random.Random(4)
    texts = [(i, t) for i, t in enumerate(passages(rng, 80))]
    names = ["row", "key", "VERSION", "parts", "covered", "of", "place", "hashes", "_key", "_parts", "one"]
    wanted = covered_parts(texts)
    for hot in (1000, 1):  # without and with windows matched by broadcast
        monkeypatch.setattr(line_dedup, "HOT", hot)
        found = line_dedup.drop_repeated_lines(named_like_inner_columns(spark, [*texts, (200, None)], names))
        assert found.columns == ["doc_id", "text", *names, "n_removed"]
        rows = {r.doc_id: r for r in found.collect()}
        assert {k: rows[k].n_removed for k in wanted} == {k: len(gone) for k, gone in wanted.items()}
        assert all(rows[k].text == t for k, t in texts if not wanted[k]) and rows[200].text is None
        assert all(rows[7][name] == f"mine {name}" for name in names)
