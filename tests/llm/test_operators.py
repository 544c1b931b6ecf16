"""Each operator against a brute-force version, an exact round trip or held-out labels."""

from __future__ import annotations

import base64
import hashlib
import itertools
import random
import re
import struct

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from barsift.llm import jaccard, languages, mixing, personal, quality, sentences, shards, storage, templates, tokens, warc


def texts(spark, data_root, name="sf0.01", column="text", table="documents"):
    return spark.read.parquet(str(data_root / name / f"{table}.parquet"))


def test_every_near_pair_is_linked(spark, data_root):
    docs = texts(spark, data_root)
    sets = {r.doc_id: set(jaccard.ngram_set(r.text, 5).tolist()) for r in docs.collect()}
    holders: dict = {}
    for doc_id, grams in sets.items():
        for g in grams:
            holders.setdefault(g, []).append(doc_id)
    pairs = {p for own in holders.values() for p in itertools.combinations(sorted(own), 2)}
    near = [p for p in pairs if len(sets[p[0]] & sets[p[1]]) >= 0.8 * len(sets[p[0]] | sets[p[1]])]
    want = dict.fromkeys(sets, 0)
    for a, b in near:
        want[a] += 1
        want[b] += 1
    for bucket in (1000, 3):  # small buckets are split, and what stays large is compared in blocks
        found = {r.doc_id: r for r in jaccard.near_duplicates(docs, bucket=bucket).collect()}
        assert {d: r.n_links for d, r in found.items()} == want
        assert all(found[a].class_id == found[b].class_id <= a for a, b in near)
    assert len(near) > 50


def test_archives_round_trip(spark, data_root, scratch):
    pages = texts(spark, data_root, table="pages")
    more = pages.withColumn("page_id", F.col("page_id") + 1_000_000)
    warc.write_archives(pages.union(more), str(scratch / "w"), archive_bytes=300_000)
    found = warc.read_archives(spark, str(scratch / "w")).withColumn("page_id", warc.page_of(F.col("record_id"))).collect()
    want = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    assert len(found) == 2 * len(want) and all(r.error is None for r in found)
    for r in found:
        html = want[r.page_id % 1_000_000]
        repeats = r.page_id < 1_000_000 and len(html) >= 1000
        assert r.record_type == ("revisit" if repeats else "response")
        assert r.payload == (None if repeats else html)
        assert (r.payload_bytes, r.payload_digest) == (len(html), hashlib.sha1(html).hexdigest())
    assert len({r.path for r in found}) > 1


def test_damaged_archives():
    good = warc.record(1, "http://a.example/", b"payload", hashlib.sha1(b"payload").hexdigest(), None, "2020-01-01T00:00:00Z")
    assert warc.parse(good)["error"] is None
    assert warc.parse(good.replace(b"WARC-Date", b"Date"))["error"] == "missing header WARC-Date"
    assert warc.parse(good[:-1])["error"] == "wrong content length"
    assert warc.parse(good.replace(b"payload\r\n", b"paYload\r\n"))["error"] == "wrong payload digest"
    assert warc.parse(b"nothing")["error"] == "not a WARC record"
    raw = zstandard.ZstdCompressionDict(b"WARC/1.1 payload response " * 50)
    one = zstandard.ZstdCompressor(dict_data=raw).compress(good)
    packed = zstandard.ZstdCompressor().compress(raw.as_bytes())
    whole = struct.pack("<II", warc.DICTIONARY_MAGIC, len(packed)) + packed + one + warc.EMPTY_FRAME.encode() + one
    assert [f[1:] for f in warc.frames(memoryview(whole))] == [(good, None)] * 2
    assert [f[2] for f in warc.frames(memoryview(whole[:-3]))] == [None, "truncated frame"]
    assert base64.b32encode(bytes.fromhex(hashlib.sha1(b"payload").hexdigest())) in good


def test_mix_meets_targets(spark, data_root):
    docs = texts(spark, data_root).select("doc_id", "text", "source")
    rows = mixing.mix_sources(docs.withColumn("sources", F.array("source"))).collect()
    assert rows and all(0 <= r.taken <= 3 * r.size for r in rows)
    source = {r.doc_id: r.source for r in docs.collect()}
    taken: dict = {}
    for r in rows:
        of = taken.setdefault(source[r.doc_id], [0, 0, r.target, r.source_size])
        of[0], of[1] = of[0] + r.taken, of[1] + r.size
    assert all(abs(t - target) <= 1 and size == stated for t, size, target, stated in taken.values())


def test_flow_repeats_evenly_and_uses_overlaps():
    assert mixing.share_out({"a": 10, "b": 100}, {"a": 1, "b": 1}) == {"a": 30.0, "b": 80.0}
    groups = {("a",): 10, ("a", "b"): 10, ("b",): 10}
    assert mixing.route(groups, {"a": 20, "b": 10}) == dict.fromkeys(groups, 10)
    assert mixing.route(groups, {"a": 60, "b": 0}) == {("a",): 30, ("a", "b"): 30, ("b",): 0}


def test_flow_is_the_cheapest():
    """Every way to take words from up to three groups, for small made-up sizes."""
    pick = random.Random(7)
    for _ in range(60):
        groups = {g: pick.randint(0, 3) for g in pick.sample([("a",), ("b",), ("a", "b")], pick.randint(1, 3))}
        quotas = {s: pick.randint(0, 6) for s in sorted({s for g in groups for s in g})}
        price = lambda size, words: sum(n * (n + 1) // 2 * min(size, max(0, words - n * size)) for n in range(3))
        ways = {}
        for words in itertools.product(*(range(3 * size + 1) for size in groups.values())):
            for of_both in range(words[list(groups).index(("a", "b"))] + 1) if ("a", "b") in groups else (0,):
                got = {"a": of_both, "b": -of_both}
                for g, n in zip(groups, words):
                    got[g[-1]] += n
                if all(got.get(s, 0) <= q for s, q in quotas.items()):
                    cost = sum(price(size, n) for size, n in zip(groups.values(), words))
                    ways[sum(words)] = min(cost, ways.get(sum(words), cost))
        taken = mixing.route(groups, quotas)
        assert (sum(taken.values()), sum(price(groups[g], n) for g, n in taken.items())) == (max(ways), ways[max(ways)])


def test_repeated_passage_goes_where_it_isnt_first(spark):
    passage = "The first of these sentences is long enough. The second one follows it at once. A third closes the passage and ends it there."
    docs = [(5, f"Before. {passage} After."), (2, f"{passage} Its own end."), (9, f"é {passage}\nLast line"), (1, "Nothing here. At all. Yes.")]
    rows = sentences.remove_repeated_sentences(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    left = {r.doc_id: r.text for r in rows}
    # in document 9 the first sentence has another beginning, so only the two after it are repeated
    first = "é The first of these sentences is long enough. "
    assert left == {1: docs[3][1], 2: docs[1][1], 5: "Before. After.", 9: first + "Last line"}
    (span,) = next(r.removed for r in rows if r.doc_id == 5)
    assert docs[0][1][span.start : span.end] == passage + " "


def cut_sentences(text):
    """Words and ends of sentences, by the rules in plain Python: (first character, words) of each."""
    words = [(m.start(), m[0], text.count("\n", 0, m.start())) for m in re.finditer(r"[^ \t\n\v\f\r]+", text)]
    found, own = [], []
    for k, (at, word, line) in enumerate(words):
        own.append((at, word))
        if word[-1] in ".!?" or k + 1 == len(words) or words[k + 1][2] > line:
            found.append(own)
            own = []
    return found


def test_removed_passages_equal_a_plain_search(spark, data_root):
    docs = texts(spark, data_root).select("doc_id", "text")
    documents = {r.doc_id: r.text or "" for r in docs.collect()}
    split = {d: cut_sentences(t) for d, t in documents.items()}
    runs, first = {}, {}
    for d in sorted(documents):
        own = split[d]
        length = min(2, len(own)) or 1
        sizes = [(k, length) for k in range(len(own) - length + 1) if sum(map(len, own[k : k + length])) >= 6]
        sizes += [(k, 1) for k in range(len(own)) if length > 1 and len(own[k]) >= 50]
        for k, n in sizes:
            end = own[k + n - 1][-1]
            key = documents[d][own[k][0][0] : end[0] + len(end[1])]
            runs.setdefault(d, []).append((k, n, key))
            first[key] = min(first.get(key, (d, k)), (d, k))
    want = {}
    for d, own in split.items():
        gone = {s for k, n, key in runs.get(d, ()) if first[key] != (d, k) for s in range(k, k + n)}
        starts = [s[0][0] for s in own] + [len(documents[d])]
        want[d], k = [], 0
        while k < len(own):
            end = k
            while end in gone:
                end += 1
            size = sum(map(len, own[k:end]))
            if size >= 16 or size >= 12 and end - k == len(own):
                want[d].append((starts[k], starts[end]))
            k = end + 1
    found = sentences.remove_repeated_sentences(docs.repartition(7)).collect()
    assert {r.doc_id: [tuple(s) for s in r.removed] for r in found} == want
    assert sum(map(bool, want.values())) > 100


def test_repeats_of_few_sentences_go(spark):
    short = "A text of one sentence that has more than a dozen words in it, without a second."
    pair = "Only two sentences stand in this text of some words. Their copies go as well."
    long = " ".join(f"word{k}" for k in range(60)) + "."
    docs = [(1, short), (2, short), (3, pair), (4, pair), (5, f"One. {long} Two."), (6, f"Three. {long} Four."), (7, "Few words."), (8, "Few words.")]
    rows = sentences.remove_repeated_sentences(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == dict(docs) | {2: "", 4: "", 6: "Three. Four."}


def test_hilbert_curve_moves_one_cell_at_a_time():
    for dimensions, bits in ((2, 5), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
        index = shards.hilbert_index(cells, bits)
        assert sorted(index) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_shards_are_even_and_narrow(spark, data_root, scratch):
    docs = texts(spark, data_root).select("doc_id", "source", "n_chars", "text")
    placed = shards.hilbert_shards(docs.drop("text"), ["source", "n_chars"], 7, ties=("doc_id",))
    slots: dict = {}
    for r in placed.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(7)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    shards.write_shards(docs, placed, "doc_id", str(scratch / "shards"))
    written = spark.read.parquet(str(scratch / "shards"))
    assert written.count() == docs.count()
    assert written.groupBy("shard").agg(F.countDistinct("source").alias("n")).agg(F.avg("n")).first()[0] < 15


def test_token_files_hold_the_tokenizer_ids(spark, data_root, scratch):
    encoder = tokens.Encoder(tokens.tokenizer_definition())
    pick = random.Random(1)
    parts = ["a", "b c", " ", "  ", "\n", "\t", " \n", "\xa0", "\x1c", "é", "12", ".", "<|endoftext|>", "'s", "漢字", "word"]
    odd = ["".join(pick.choices(parts, k=pick.randint(0, 20))) for _ in range(3000)]
    plain = Tokenizer.from_str(tokens.tokenizer_definition())
    odd += ["x" * 500 + " it's 'such 'lle a' s\u3000" + "१२x̂ 🎉" * 9, "漢字" * 700]
    want = [plain.encode(t, add_special_tokens=False).ids for t in odd]
    assert [ids.tolist() for ids in encoder.encode(odd)] == want
    small = tokens.Encoder(tokens.tokenizer_definition(), places=64, width=2, longest=4, at_once=30)
    assert [ids.tolist() for ids in small.encode(odd)] == want  # pieces push one another out of the table, and texts are cut
    lower = plain.to_str().replace('"normalizer":null', '"normalizer":{"type":"Lowercase"}')
    assert tokens.Encoder(lower).encode(["It IS"])[0].tolist() == plain.encode("it is").ids
    docs = texts(spark, data_root)
    path = str(scratch / "tokens")
    tokens.write_token_files(docs, path, tokens.tokenizer_definition(), length=64, file_tokens=50_000)
    at = 0
    whole = {r.doc_id: r for r in tokens.token_index(spark, path).collect()}
    for r in docs.orderBy("doc_id").collect():
        ids = [*plain.encode(r.text or "", add_special_tokens=False).ids, 2]
        crc = np.frombuffer(np.array(ids, "<u4").tobytes(), np.uint8)
        assert (whole[r.doc_id].start, whole[r.doc_id].n_tokens) == (at, len(ids))
        assert whole[r.doc_id].ids_crc32 == __import__("zlib").crc32(crc.tobytes())
        at += len(ids)
    assert storage.read_files(spark, path).count() > 5
    for file in storage.read_files(spark, path).collect():
        mapped = tokens.Sequences(file.path.removeprefix("file:"))
        _, ids, _, ends = tokens.unpack(file.content)
        assert len(mapped) == len(ids) // 64 and not mapped[0].flags.owndata and not mapped[0].flags.writeable
        assert np.concatenate([mapped[k] for k in range(len(mapped))]).tolist() == ids[: ends[-1]].tolist()


def test_languages_of_held_out_documents(spark, data_root):
    docs = texts(spark, data_root)
    held = languages.held_out()
    found = languages.identify_languages(docs.where(held), docs.where(~held)).join(docs.select("doc_id", "lang"), "doc_id")
    rows = found.where("lang is not null").collect()
    assert len(rows) > 200 and sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)


def test_stretches_of_a_text_that_changes_its_language(spark, data_root):
    docs = texts(spark, data_root).select("doc_id", "text", "lang")
    own = {r.lang: r.text.split() for r in docs.where("lang is not null and length(text) > 1500").orderBy("doc_id").collect()}
    first, second = [own[lang] for lang in sorted(own)[:2]]
    parts = ["\u0130 \N{PARTY POPPER} " + " ".join(first[:40]), " ".join(second[:50]), " ".join(first[50:90])]
    mixed = spark.createDataFrame([(1, " ".join(parts)), (2, "5\u00b2 \u00bd 12"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.stretches] for r in languages.language_stretches(mixed, docs).collect()}
    cuts = np.cumsum([len(p) + 1 for p in parts])
    assert found[2] == found[3] == []
    assert [lang for a, b, lang in found[1] if b - a > 60] == [sorted(own)[k] for k in (0, 1, 0)]
    right = sum(max(0, min(b, cut) - max(a, cut - len(p) - 1)) for p, cut, k in zip(parts, cuts, (0, 1, 0)) for a, b, lang in found[1] if lang == sorted(own)[k])
    assert right > 0.95 * cuts[-1]
    assert {r.lang_pred for r in languages.identify_languages(mixed.where("doc_id > 1"), docs).collect()} == {"und"}


def test_corpus_keeps_mixed_languages_and_unlabelled_documents(spark, data_root):
    docs = texts(spark, data_root).select("doc_id", "text", "lang")
    own = {r.lang: r.text.split() for r in docs.where("lang is not null and length(text) > 1500").orderBy("doc_id").collect()}
    first, second, third = [own[lang] for lang in sorted(own)[:3]]
    more = [(-1, " ".join(first[:45] + second[:35] + third[:20]), None), (-2, "Ωραία μέρα σήμερα για όλους τους ανθρώπους " * 9, None), (-3, "12 34 !", None)]
    whole = docs.union(spark.createDataFrame(more, docs.schema))
    kept = {r.doc_id for r in corpus_pipeline.in_known_language(spark, whole, "").collect()}
    assert -1 in kept and not {-2, -3} & kept
    bare = whole.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.in_known_language(spark, bare, "").count() == whole.count()


def test_marginals_equal_enumeration():
    """The forward-backward probabilities of a short chain against a sum over all labellings."""
    tagger = languages.Tagger(["a", "b", "c"])
    values = np.random.default_rng(3)
    tagger.transitions[...] = values.normal(size=(3, 3))
    scores = values.normal(size=(1, 4, 3)).astype(np.float32)
    want = np.zeros((4, 3))
    for path in itertools.product(range(3), repeat=4):
        weight = np.exp(sum(scores[0, t, y] for t, y in enumerate(path)) + sum(tagger.transitions[a, b] for a, b in itertools.pairwise(path)))
        for t, y in enumerate(path):
            want[t, y] += weight
    found, moves = tagger.marginals(scores, np.ones((1, 4), bool))
    assert np.allclose(found[0], want / want.sum(1, keepdims=True), atol=1e-5) and moves.sum() == pytest.approx(3, abs=1e-4)


def test_strict_spans_equal_plain_patterns():
    """Made-up strings of the parts that personal data consists of."""
    pick = random.Random(2)
    parts = ["a", "b", "@", ".", "1", "25", "4", "+", "-", " ", "(", ")", "x.com", "4539578763621486", "1.2.3.4", "\n", "é"]
    for _ in range(20_000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 30)))
        want = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [tuple(s)[1:] for s in personal.strict_spans(text) if s.kind == 0] == want
        want = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
        assert [tuple(s)[1:] for s in personal.strict_spans(text) if s.kind == 1] == want


def luhn(digits):
    return sum(int(d) if k % 2 == 0 else int("0246813579"[int(d)]) for k, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    """Card and phone numbers by their plain patterns."""
    card = [m.span() for m in re.finditer("[0-9]([ -]?[0-9])+", text) if 16 <= len(d := re.sub("[ -]", "", m[0])) <= 19 and luhn(d)]
    phone = [m.span() for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return card, phone


def test_card_and_phone_numbers_equal_plain_patterns(spark, data_root):
    """Made-up strings of digits, and all documents."""
    pick = random.Random(5)
    parts = ["4539578763621486", "4539 5787 6362 1486", "0", "00", "12", "7", " ", "-", "+", "(", ")", ".", "x", "+44 20 7946 0958"]
    made_up = ["".join(pick.choices(parts, k=pick.randint(0, 14))) for _ in range(20_000)]
    assert sum(map(bool, (plain_spans(t)[0] for t in made_up))) > 500
    for text in made_up:
        assert [[tuple(s)[1:] for s in personal.strict_spans(text) if s.kind == k] for k in (2, 3)] == list(plain_spans(text))
    docs = texts(spark, data_root)
    found = {r.doc_id: r for r in personal.find_personal_data(docs).collect()}
    for r in docs.collect():
        text, row = r.text or "", found[r.doc_id]
        email = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ip = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) < 256 for p in m[0].split("."))]
        every = dict(zip(("email", "ip", "card", "phone"), (email, ip, *plain_spans(text))))
        listed = ",".join(f"{kind}:{a}:{b}" for kind, own in every.items() for a, b in own)
        assert [row[f"n_{kind}"] for kind in every] == [len(own) for own in every.values()]
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and set(filter(None, listed.split(","))) <= set(row.spans.split(","))


def test_time_for_personal_data_grows_with_the_text():
    """Spans stay apart however many there are: made-up numbers, more than could be compared with one another."""
    pick = random.Random(9)
    spans = sorted({personal.Span(3, a, a + pick.randint(1, 12)) for a in (pick.randrange(4_000_000) for _ in range(300_000))}, key=lambda s: s.end)
    taken = personal.Taken(spans[::3])
    kept = [s for s in spans if taken.take(s)]
    assert all(a < b for a, b in zip(taken.starts, taken.ends)) and all(a <= b for a, b in zip(taken.ends, taken.starts[1:]))
    few = spans[:300]
    taken, chosen = personal.Taken([]), []
    for s in few:
        free = not any(s.start < c.end and c.start < s.end for c in chosen)
        assert taken.take(s) == free
        chosen += [s] * free
    assert kept


def test_trees_add_looser_spans():
    """Made-up numbers: most have the strict format, and one in the same context lacks only the plus sign."""
    pick = random.Random(4)
    number = lambda: f"1 ({pick.randint(200, 999)}) 555-{pick.randint(1000, 9999)}"
    known = [f"please call me at +{number()} today" for _ in range(600)]
    other = [f"the total was {pick.randint(10, 99)} {pick.randint(100, 999)} in all" for _ in range(600)]
    judge = personal.train_judge([t for pair in zip(known, other) for t in pair])
    assert judge.least[3] < 1
    assert judge.accepted(other[0], []) == []
    assert personal.strict_spans(known[0])[0].kind == 3
    loose = known[0].replace("+", "")
    (found,) = judge.accepted(loose, personal.strict_spans(loose))
    assert loose[found.start : found.end] == known[0][len("please call me at +") : -len(" today")]


def test_looser_forms_of_each_kind_are_added(spark, data_root):
    """Made-up personal data in looser forms, in the sample's own texts, beside a card number with a wrong digit."""
    judge = personal.train_judge([r.text or "" for r in texts(spark, data_root, "sf0.1").where("text rlike '[0-9@]'").orderBy("doc_id").collect()])
    for kind, own in [(0, "jane.roe (at) mail (dot) example (dot) com"), (0, "jane.roe at example dot com"), (1, "10 . 20 . 30 . 40"),
                      (2, "4539.5787.6362.1486"), (3, "1 (372) 555-7739"), (3, "372-555-7739")]:
        text = f"and the rest of it {own} then goes on"
        assert [(s.kind, text[s.start : s.end]) for s in judge.accepted(text, personal.strict_spans(text))] == [(kind, own)]
    for other in ("4539578763621487", "2019-03-14", "1998 - 2004", "300 . 20 . 30 . 400"):
        text = f"and the rest of it {other} then goes on"
        assert judge.accepted(text, personal.strict_spans(text)) == []


def test_templates_find_changed_questions():
    item = "If Tom Baker buys 12 apples and 3.5 kg of pears from Anna, how much does Tom Baker pay her in total?"
    index = templates.Index([(1, item)], 8, 4)
    ((_, coverage, _, same),) = index.search(f"so {item} yes")
    assert coverage > 0.8 and same
    ((_, coverage, _, same),) = index.search("If Mia buys 7 apples and 12 kg of pears from Joe, how much does Mia pay her in total?")
    assert coverage == 1 and not same
    assert list(index.search("If Mia buys 7 apples and 12 kg of pears from Joe, how much does Joe pay her in total?")) == []


def test_short_questions_are_found_word_for_word():
    # questions made up for the test
    items = ["How many red apples grow here?", "Why?", "Add 1 2 3 4 5 6 7 8 9 10 11 12", "Who is Tom Baker?", "?!", None]
    index = templates.Index(list(enumerate(items)), 8, 4)
    found = lambda text: sorted(i for i, *_ in index.search(text))
    assert found("So: how many red apples grow here, and how many red apples grow there?") == [0]
    assert found("How many green apples grow here? Who is Anna Tom Baker? Who is Tim Baker?") == []
    assert found("Ask Anna: who is tom baker? But why?") == [1, 3]
    assert found("add 1 2 3 4 5 6 7 8 9 10 11 12 and more") == [2] and found("add 1 2 3 4 5 6 7 8 9 10 11 13") == []
    assert found("") == found("How many") == []


def test_numbers_of_a_question_may_become_equal_or_differ():
    item = "Tom has 3 red apples and 5 green apples, then he buys 3 more pears and eats 2 km away from his home."
    index = templates.Index([(1, item)], 8, 4)
    for numbers in ((4, 4, 6, 2), (3, 5, 7, 2), (9, 9, 9, 9)):
        text = "Tom has {} red apples and {} green apples, then he buys {} more pears and eats {} miles away from his home.".format(*numbers)
        ((_, coverage, _, same),) = index.search(text)
        assert coverage == 1 and not same


def test_all_benchmark_passages_are_found(spark, data_root):
    docs, items = texts(spark, data_root), texts(spark, data_root, table="benchmark")
    want = {(d.doc_id, i.item_id) for d in docs.collect() for i in items.collect() if d.text and i.text in d.text}
    found = templates.find_benchmark_items(docs, items, block=15)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and want


def test_quality_follows_labels(spark, data_root):
    rows = quality.judge_quality(texts(spark, data_root)).join(
        texts(spark, data_root, table="labels").withColumnRenamed("quality", "good"), "doc_id").where("not base_failed").collect()
    assert len(rows) > 200 and sum(r.kept == (r.good == 1) for r in rows) >= 0.98 * len(rows)


def test_counts_equal_plain_patterns(spark, data_root):
    pick = random.Random(3)
    parts = ["a", "bb", "é", " ", " ", "\n", "\n", "\t", "#", "<|", "\x0b", "\xa0", "a b\n", "same line here\n", "漢"]
    made_up = [None, ""] + ["".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(5000)]
    for text in made_up + [r.text for r in texts(spark, data_root).collect()]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times = {}
        for w in windows:
            times[w] = times.get(w, 0) + 1
        repeated = {k + n for k, w in enumerate(windows) if times[w] > 1 for n in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or "")) if words else 0
        assert quality.text_counts(text)[:5] == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated))


def test_agreement_finds_the_good_rules():
    random_ = np.random.default_rng(5)
    truth = random_.random(20_000) < 0.7
    accuracy = np.array([0.95, 0.9, 0.8, 0.55])
    votes = np.where(random_.random((len(truth), 4)) < accuracy, truth[:, None], ~truth[:, None]).astype(int)
    patterns, count = np.unique(votes, axis=0, return_counts=True)
    _, found = quality.agreement(patterns, count)
    assert np.abs(found - accuracy).max() < 0.05


def test_texts_that_differ_at_the_end_get_ranges_of_their_own(spark):
    rows = [(k, s) for k, s in enumerate(["web-crawl-2023", "web-crawl-2024", "news", None] * 500)]
    df = spark.createDataFrame(rows, "doc_id long, source string")
    assert shards.text_cuts(df, "source", 64) == ["news", "web-crawl-2023", "web-crawl-2024"]
    placed = shards.hilbert_shards(df, ["source"], 4, ties=("doc_id",)).groupBy("shard").agg(F.collect_set("source").alias("s")).collect()
    assert all(len(r.s) <= 1 for r in placed)
    many = [f"{k % 997:04}" for k in range(5000)] + ["0500"] * 2000
    cuts = shards.text_cuts(spark.createDataFrame([(v,) for v in many], "source string"), "source", 16)
    cells = np.bincount(shards.text_cells(__import__("pyarrow").array(many), cuts))
    assert "0500" in cuts and len(cells) <= 17 and sorted(cells)[-2] < 2 * len(many) / 16


def test_families_of_near_copies(spark):
    """Texts made up for the test: many small changes of one text, some larger ones, and other texts."""
    rng = random.Random(5)
    base = [f"w{k}" for k in range(150)]
    rows = []
    for changes in [1] * 60 + [2] * 30 + [3] * 30 + [4] * 20:
        words = list(base)
        for at in rng.sample(range(150), changes):
            words[at] = f"x{rng.randrange(40)}"
        rows.append(" ".join(words))
    rows += rows[:10] + [" ".join(rng.choices(base, k=60)) for _ in range(20)]
    sets = [set(jaccard.ngram_set(t, 5).tolist()) for t in rows]
    want = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    for bucket in (1000, 20):
        found = {r.doc_id: r for r in jaccard.near_duplicates(docs, recall=0.999999, bucket=bucket).collect()}
        assert [found[k].n_links for k in range(len(rows))] == want
        assert {found[k].class_id for k in range(150) if want[k]} == {0}
