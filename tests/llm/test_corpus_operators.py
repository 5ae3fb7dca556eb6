"""The corpus operators against brute force, on small rows built here.

All texts, addresses and numbers are made up for the test.
"""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm import (
    decontamination,
    exact_dedup,
    language_id,
    line_dedup,
    personal_data,
    piece_sampling,
    quality,
    simhash,
    token_counts,
    url_rules,
)
from cartwheel.llm.components import connected_components

LONG = "the quick brown fox, " * 4000
ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "É ß 漢字 \U0001f600 a▁b  c"), (5, LONG), (5, LONG), (6, "one"), (7, "<|endoftext|>x it's")]


def documents(spark, rows):
    """Rows of (id, text) with more columns, some named like those that operators add."""
    named = spark.createDataFrame(rows, "doc_id long, text string")
    return named.withColumns({"score": F.lit("mine"), "count": F.lit(1), "code": F.lit(None).cast("int")})


def by_id(frame):
    return {r[0]: r for r in frame.collect()}


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = token_counts.with_token_counts(documents(spark, ODD), path).collect()
    assert len(found) == len(ODD)
    for row in found:
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids)
    assert token_counts.with_token_counts(documents(spark, ODD).limit(0), path).count() == 0


def test_sampled_pieces_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = documents(spark, ODD)
    found = piece_sampling.sample_pieces(docs, path).collect()
    assert all(r.lossless for r in found)
    assert library.decode(found[4].pieces) == LONG and found[0].pieces == found[1].pieces == []
    again = piece_sampling.sample_pieces(docs.repartition(3), path).select("doc_id", "pieces").distinct()
    assert {r.doc_id: r.pieces for r in again.collect()} == {r.doc_id: r.pieces for r in found}
    other = piece_sampling.sample_pieces(docs.withColumn("doc_id", F.col("doc_id") + 50), path)
    assert by_id(other)[55].pieces != found[4].pieces


def test_pieces_are_drawn_by_their_weight():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        pieces = piece_sampling.Pieces(f.read(), 0.3)
    ways = {}

    def spell(rest, ids, weight):
        if not rest:
            ways[tuple(ids)] = np.exp(weight)
        for p, i in texts.items():
            if rest.startswith(p):
                spell(rest[len(p) :], [*ids, i], weight + pieces.weight[i])

    texts = {pieces.spelling[i].decode(): i for i in set(pieces.ids.tolist()) - {-1} if pieces.spelling[i].decode() in " than"}
    spell(" than", [], 0.0)
    drawn = piece_sampling.Lattices(pieces).sample(["than"] * 20_000, np.arange(20_000, dtype=np.uint64) * np.uint64(7919**4))
    for ids, weight in ways.items():
        share = np.mean([tuple(x.tolist()) == ids for x in drawn])
        assert share == pytest.approx(weight / sum(ways.values()), abs=0.015)


def test_pieces_of_letters_and_other_characters_are_drawn():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        pieces = piece_sampling.Pieces(f.read(), 0.3)
    mixed = {i: t.decode() for i, t in pieces.spelling.items() if len(t) > 1 and re.search(r"[^\W\d_][^\w\s]|[^\w\s][^\W\d_]|[^\W\d_]\d|\d[^\W\d_]", t.decode())}
    assert mixed
    for i, text in mixed.items():
        drawn = piece_sampling.Lattices(pieces).sample([text.strip()] * 5000, np.arange(5000, dtype=np.uint64) * np.uint64(7919**4))
        assert any(i in x for x in drawn)


def test_benchmark_windows(spark):
    rng = random.Random(1)
    item = words(rng, 25)
    rows = [*ODD, (10, f"{words(rng, 30)} {item.upper()}! {words(rng, 9)}"), (11, " ".join(item.split()[:9])), (12, "x short item y"),
            (13, words(rng, 40))]
    bench = spark.createDataFrame([("a", item), ("b", "Short, item"), ("a", item), (None, None), ("c", "")], "item_id string, text string")
    matched = decontamination.match_benchmark(documents(spark, rows), bench)
    found = {r.doc_id: r.match for r in matched.collect()}
    assert (found[10].begins, found[10].ends, found[10]["items"]) == ([30], [55], ["a"])
    assert (found[12].begins, found[12].ends, found[12]["items"]) == ([1], [3], ["b"])
    assert not any(found[i].begins for i in (1, 2, 3, 4, 5, 11, 13)) and found[1].n_words == 0
    cut = by_id(decontamination.without_passages(matched))
    assert cut[12].text == "x  y" and cut[10].text == rows[-4][1].replace(item.upper(), "") and cut[5].text == LONG
    empty = decontamination.match_benchmark(documents(spark, rows), bench.limit(0))
    assert not any(r.match.begins for r in empty.collect())


def test_benchmark_in_several_blocks_gives_the_same(spark, monkeypatch):
    rows = [(1, "a b c d e f"), (2, "d e f"), (3, "q")]
    bench = spark.createDataFrame([("1", "a b c"), ("2", "c d e"), ("3", "q")], "item_id string, text string")
    whole = decontamination.match_benchmark(documents(spark, rows), bench).select("doc_id", "match").collect()
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 5)
    assert decontamination.match_benchmark(documents(spark, rows), bench).select("doc_id", "match").collect() == whole
    assert whole[0].match.ends == [5]


def test_exact_duplicates(spark):
    rows = [*ODD, (20, "a  b"), (19, "a\tb"), (21, "a b "), *[(i, "many") for i in range(30, 90)]]

    def fold(t):
        return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).digest()

    for row in exact_dedup.group_exact_duplicates(documents(spark, rows)).collect():
        same = [i for i, t in rows if fold(t) == bytes(row.digest)]
        assert row.doc_id in same and (row.keep_id, row.group_size) == (min(same), len(same))
    assert exact_dedup.group_exact_duplicates(documents(spark, rows).limit(0)).count() == 0


def test_index_takes_digests_in_and_out(spark):

    def digest(i):
        return hashlib.sha256(str(i).encode()).digest()

    def keyed(ids):
        return spark.createDataFrame([(bytearray(digest(i)), i) for i in ids], "digest binary, key long")

    live = exact_dedup.update_index(keyed(range(50)))
    after = exact_dedup.update_index(keyed([3, 60]), live=live, deleted=keyed([3, 4, 99]).select("digest"))
    found = {r.keep_id: r.group_size for r in after.collect()}
    assert found == {i: 1 for i in [*range(50), 60] if i != 4}


def test_cuckoo_filter_grows_from_stored_digests():
    bucket, digests = exact_dedup.Bucket(), [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(3000)]
    for i, d in enumerate(digests):
        bucket.insert(d, i, 1)
    assert all(d in bucket.filter for d in digests) and bucket.filter.slots > 16
    for d in digests[:1500]:
        bucket.delete(d)
    assert all(d in bucket.filter for d in digests[1500:]) and len(bucket.stored) == 1500
    assert sum(d in bucket.filter for d in digests[:1500]) < 15


def test_repeated_lines(spark):
    rows = [*ODD, (10, "a\nb\nc\nd\ne"), (11, "x\na\nb\nc\nd\ny"), (12, "a\nb\nq"), (13, "r\nr\nr\nr\nr\nr"), (14, "a\nb\nc")]
    found = by_id(line_dedup.drop_repeated_lines(documents(spark, rows)))
    assert [found[i].text for i in (10, 11, 12, 13, 14)] == ["a\nb\nc\nd\ne", "x\ny", "a\nb\nq", "r\nr\nr", ""]
    assert found[11].n_removed == 4 and found[1].text is None and found[2].text == "" and found[5].text == LONG


def test_repeated_passages_within_lines(spark):
    rng = random.Random(7)
    long, short = words(rng, 60), words(rng, 20)
    rows = [(1, f"One is here. Two is there! Is three? {short}\n{long}"), (2, "Mine.  One is here. Two is there! Is three?\nEnd. "), (3, long),
            (4, f"{short}\nq"), (5, f"q\n{long}\nNew.  Text\n"), (6, "A. B.\n\nC.  D")]
    found = by_id(line_dedup.drop_repeated_lines(documents(spark, rows)))
    assert [found[i].text for i in range(1, 7)] == [rows[0][1], "Mine. \nEnd. ", "", rows[3][1], "q\nNew.  Text\n", rows[5][1]]


def test_near_links_connect_what_brute_force_connects(spark):
    rng = random.Random(5)
    codes = {rng.getrandbits(64) for _ in range(300)}
    for code in list(codes)[:40]:  # chains and a dense group around each of some codes
        for _ in range(8):
            for _ in range(rng.randint(1, 4)):
                code ^= 1 << rng.randrange(64)
            codes.add(code)
    codes = np.array(sorted(codes), np.uint64)
    label = np.arange(len(codes))
    for i in range(len(codes)):
        for j in np.flatnonzero(np.bitwise_count(codes ^ codes[i]) <= 4):
            label[label == max(label[i], label[j])] = min(label[i], label[j])
    frame = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "code long")
    for size in (2000, 5):  # the latter splits shards into parts
        roots = {r.node: r.root for r in connected_components(simhash.near_links(frame, shard_size=size)).collect()}
        groups = [roots.get(int(c), int(c)) for c in codes.view(np.int64)]
        assert len(set(zip(groups, label.tolist(), strict=True))) == len(set(groups)) == len(set(label.tolist()))


def test_near_duplicate_documents(spark):
    rng = random.Random(2)
    text = words(rng, 400)
    rows = [*ODD, (10, text), (11, text.upper()), (12, text + " end"), (13, words(rng, 400))]
    found = by_id(simhash.group_near_duplicates(documents(spark, rows)))
    assert [found[i].component_id for i in (1, 2, 3, 10, 11, 12, 13)] == [1, 1, 1, 10, 10, 10, 13]
    assert found[1].fingerprint == 0


def test_quality_on_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(i, words(rng, 60) if i % 2 else " ".join(f"{w.upper()}!!" for w in words(rng, 60).split())) for i in range(400)]
    docs = documents(spark, [*rows[:300], (1000, None)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(1000, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    found = by_id(quality.score_quality(documents(spark, [*rows[300:], *ODD]), model).select("doc_id", "score"))
    assert np.mean([(found[i].score >= 0.7) == i % 2 for i, _ in rows[300:]]) > 0.95
    assert all(0 <= found[i].score <= 1 for i, _ in ODD)
    none = quality.fit_quality(docs, labels.limit(0))
    assert {r.score for r in quality.score_quality(docs, none).collect()} == {0.5}


def test_language_on_held_out_texts(spark):
    rng = random.Random(4)

    def of(letters):
        return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(20))

    rows = [(i, of("abcdeé" if i % 2 else "abcdxy"), "one" if i % 2 else "two") for i in range(200)]
    model = language_id.fit_languages(spark.createDataFrame([*rows[:150], (500, None, "one"), (501, "a", None)], "doc_id long, text string, lang string"))
    found = by_id(language_id.identify_language(documents(spark, [r[:2] for r in rows[150:]] + [*ODD, (8, "12 !")]), model).select("doc_id", "lang_pred", "score"))
    assert all(found[i].lang_pred == lang for i, _, lang in rows[150:])
    assert [found[i].lang_pred for i in (1, 2, 3, 8)] == ["und"] * 4 and found[5].lang_pred in ("one", "two")
    assert {r.lang_pred for r in language_id.identify_language(documents(spark, ODD), {}).collect()} == {"und"}


def test_code_lengths_are_those_of_escape_by_escape_counting():
    windows, starts = language_id.byte_windows([b"abracadabra", b"", b"ab"])
    assert len(windows) == 13 and starts.tolist() == [0, 11, 11]
    levels = language_id._levels(*np.unique(windows[:11], return_counts=True))
    # After "a" came b (twice), c and d: a new byte escapes from there to the uncontexted counts.
    wanted = np.array([int.from_bytes(b"zzab"), int.from_bytes(b"zzar")], np.uint32)
    assert language_id.code_lengths(levels, wanted) == pytest.approx([-np.log2(2 / 7), -np.log2(3 / 7) - np.log2(2 / 16)])


def test_strict_personal_data(spark):
    text = "é a.b@c.de_x@y.zz f@g 1.2.3.4.5.6.7.8 300.1.1.1 4111 1111-1111 1111 4111111111111112 +1 (212) 555-0100, +12"
    found = by_id(personal_data.find_personal_data(documents(spark, [*ODD, (9, text), (10, "1" * 50_000)]), None))
    at = {k: [text[s.start : s.end] for s in found[9].spans[k]] for k in personal_data.KINDS}
    assert at["email"] == ["a.b@c.de", "_x@y.zz"] and at["ip"] == ["1.2.3.4", "5.6.7.8"]
    assert at["phone"] == ["+1 (212) 555-0100"] and at["number"] == []
    assert not any(found[i].spans[k] for i in (1, 2, 3, 5, 10) for k in personal_data.KINDS)


def test_trees_find_what_lacks_its_telltale_mark(spark):
    rng = random.Random(6)

    def n(digits):
        return "".join(rng.choice("123456789") for _ in range(digits))

    rows = []
    for i in range(0, 1200, 4):
        rows += [(i, f"{words(rng, 5)} +1 ({n(3)}) {n(3)}-{n(4)} {words(rng, 5)}"), (i + 1, f"{words(rng, 5)} {words(rng, 1)}@{words(rng, 1)}.com {words(rng, 5)}"),
                 (i + 2, f"{words(rng, 5)} 20{n(2)}-{n(2)}-{n(2)} {words(rng, 5)}"), (i + 3, f"{words(rng, 5)} {n(8)} {words(rng, 5)} {n(20)} x")]
    wanted = ["(212) 555-0100", "name (at) example.com"]
    rows += [(2000 + i, f"{words(rng, 5)} {wanted[i % 2]} {words(rng, 5)}") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(personal_data.find_personal_data(docs, personal_data.fit_proposals(docs)))
    added = {i: [s.value for k in ("address", "number") for s in r.spans[k]] for i, r in found.items()}
    assert all(added[2000 + i] == [wanted[i % 2]] for i in range(100))
    assert sum(len(added[i]) for i in range(1200)) < 12


def test_trees_learn_from_every_text(spark, monkeypatch):
    searched, search = [], personal_data.with_candidates

    def counted(texts, text):
        searched.append(texts.count())
        return search(texts, text)

    monkeypatch.setattr(personal_data, "with_candidates", counted)
    assert personal_data.fit_proposals(spark.range(30_000).selectExpr("id as doc_id", "'room 1' as text")) is None  # no proposals
    assert searched == [30_000]


def test_addresses_are_proposed_in_every_spelling(spark):
    rows = list(enumerate(["john(at)example.com", "john[at]example.com", "john (at) example.com", "john@example.com"]))
    found = by_id(personal_data.with_candidates(spark.createDataFrame(rows, "doc_id long, text string"), "text"))
    assert [[s.value for s in found[i]._loose.address] for i, _ in rows] == [[text] for _, text in rows]


def test_urls(spark):
    rows = [("https://WWW.example.com/en/1?x=1", "www.example.com/en/", "allow"), ("http://a.example.com/en/", "example.com/en/", "block"),
            ("http://a.example.com/enx", "com/", "allow"), ("http://x.net/fr/a", "net/fr/", "block"), ("http://notcom", None, "allow"),
            ("nothing", None, "allow"), (None, None, "allow"), ("http://com", None, "allow")]
    pages = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "page_id long, url string")
    found = by_id(url_rules.judge_urls(pages, url_rules.HOST_RULES))
    assert [(found[i].rule, found[i].verdict) for i in range(5)] == [r[1:] for r in rows[:5]]
    assert (found[0].host, found[0].path, found[5].host, found[6].path) == ("www.example.com", "/en/1", "", "")
    assert url_rules.judge_urls(pages.limit(0), url_rules.HOST_RULES).count() == 0


def test_mined_rules_decide_unlisted_pages(spark):
    pages = [(i, f"http://s{i}.shop.com/casino/{i}" if i % 2 else f"http://s{i}.news.com/story/{i}") for i in range(100)]
    unlisted = [(200, "http://q.org/casino/7"), (201, "http://q.org/story/7")]
    rules = {"shop.com/": "block", "news.com/": "allow"}
    found = by_id(url_rules.judge_urls(spark.createDataFrame(pages + unlisted, "page_id long, url string"), rules))
    assert (found[200].verdict, found[201].verdict, found[200].decided_by) == ("block", "allow", "mined")


def test_mined_rules_see_every_part_of_a_url(spark):
    deep = [(i, f"http://s{i}.shop.com/en/a{i}/casino/{i}" if i % 2 else f"http://s{i}.news.com/en/a{i}/story/{i}.html") for i in range(100)]
    unlisted = [(200, "http://x.org/en/shop/casino/1"), (201, "http://x.org/en/b/c/d.html"), (202, "http://x.org/en/b")]
    found = by_id(url_rules.judge_urls(spark.createDataFrame(deep + unlisted, "page_id long, url string"), {"shop.com/": "block", "news.com/": "allow"}))
    assert [(found[i].verdict, found[i].decided_by) for i in (200, 201, 202)] == [("block", "mined"), ("allow", "mined"), ("allow", "none")]


def test_mined_rules_are_the_frequent_and_certain_ones(spark):
    rng = random.Random(9)
    pages = []
    for i in range(300):
        parts = sorted({rng.choice("abcdef") for _ in range(6)})
        bad = {"a", "b", "c", "d"} <= set(parts) or rng.random() < 0.1
        pages.append((i, [*parts, "z", "y"], "block" if bad else "allow"))  # y and z always come together
    rules = url_rules.mine_rules(spark.createDataFrame(pages, "page long, parts array<string>, verdict string"), key="page", min_support=0.05, min_confidence=0.8)
    assert (("a",), ("b",), ("c",), ("d",)) in [r.parts for r in rules if r.verdict == "block"]
    for rule in rules:
        fits = [v for _, parts, v in pages if all(set(group) & set(parts) for group in rule.parts)]
        assert rule.support == pytest.approx(fits.count(rule.verdict) / 300) and rule.support >= 0.05
        assert rule.confidence == pytest.approx(fits.count(rule.verdict) / len(fits)) and rule.confidence >= 0.8


def test_columns_named_like_inner_ones_come_back(spark):
    names = ["row", "found", "FOUND_", "_found", "_base", "_LOOSE", "_email_values", "key", "texts"]
    docs = spark.createDataFrame([(1, "Ana a@b.de"), (2, None)], "doc_id long, text string").withColumns({n: F.lit(f"mine {n}") for n in names})
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = language_id.fit_languages(docs.withColumn("lang", F.lit("de")))
    for found, added in (
        (language_id.identify_language(docs.withColumn("SCORE", F.lit(1)), model), ["lang_pred", "score"]),
        (piece_sampling.sample_pieces(docs.withColumn("Pieces", F.lit(1)), path), ["pieces", "lossless"]),
        (personal_data.find_personal_data(docs.withColumn("SPANS", F.lit(1)), None), ["spans"]),
    ):
        assert found.columns == ["doc_id", "text", *names, *added]
        assert [[r[n] for n in names] for r in found.collect()] == [[f"mine {n}" for n in names]] * 2
