"""Each query's columns worked out again in plain Python, over a small folder of made-up tables with odd rows."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from calendarium.llm import queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
VOCABULARY = [f"w{n}" for n in range(300)]
CAPITALS = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def prose(seed, size):
    return " ".join(np.random.default_rng(seed).choice(VOCABULARY, size))


def words(text):
    return WORD.findall((text or "").translate(CAPITALS))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


PASSAGE = prose(900, 14)
ITEMS = [("b1", PASSAGE), (None, " ".join(PASSAGE.split()[:4])), (None, PASSAGE + " tail"), ("b3", None), ("b4", ""), ("b5", "alpha beta"), ("b5", "beta gamma")]
# Made-up addresses and numbers stand among the odd texts.
ODD = [
    None, "", " ", "...", "One", "one", f"Start {PASSAGE.upper()}; end", f"{PASSAGE} {PASSAGE}", " ".join(PASSAGE.split()[:6]), "Alpha, beta gamma",
    prose(901, 4000), "Über Größe ÀB\r\nnoël  x", "a" * 3000, "0" * 5000 + ".1.1.1 and 10.0.0.25", "x.y@mail.example.com, +1 (555) 555-0100",
    "4111 1111 1111 1111 or 4111-1111-1111-1112", "Under the MIT license. under the mit LICENSE", "CC BY-NC, Apache License, Version 2", "日本 語 <|endoftext|> a",
]


@pytest.fixture(scope="module")
def documents():
    texts = ODD + [prose(n, n % 60) + ("" if n % 5 else " End") for n in range(700)]
    rows = [(n, text, None if n % 50 == 7 else ("en", "en", "de")[n % 3], None if n % 41 == 0 else f"src{n % 4}", None if n % 9 == 0 else n) for n, text in enumerate(texts)]
    return [rows[k] for k in np.random.default_rng(1).permutation(len(rows))]


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def by_id(rows):
    found = {r["doc_id"]: r.asDict() for r in rows}
    assert len(found) == len(rows)
    return found


def test_packed_pieces_hold_the_tokens_of_every_document(spark, folder, documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = queries.packed_documents(spark, folder).collect()
    of_document, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        of_document[p.doc_id].append(p)
        of_sequence[p.sequence_id].append(p)
    assert len(of_document) == len(documents)
    total = 0
    for doc_id, text, *_ in documents:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own, at = sorted(of_document[doc_id], key=lambda p: p.piece), 0
        assert [p.piece for p in own] == list(range(-(-len(ids) // 1024))) and all(p.length == 1024 for p in own[1:])
        for p in own:
            assert (p.start, p.ids_crc32) == (at, zlib.crc32(ids[at : at + p.length].tobytes()))
            at += p.length
        assert at == len(ids)
        total += at
    for held in of_sequence.values():
        held.sort(key=lambda p: p.offset)
        assert [p.offset for p in held] == [sum(q.length for q in held[:k]) for k in range(len(held))]
        assert sum(p.length for p in held) <= 1024
    assert len(of_sequence) <= -(-total // 1024) + 1


def plain_tree(nodes):
    """(root, each leaf's siblings in order) of a list of digests, level by level."""
    proofs, under = [""] * len(nodes), [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 8, len(nodes))) for k in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    proofs[leaf] += "".join(nodes[o] for o in run if o != k)
        nodes, under = [sha("".join(nodes[k] for k in run)) for run in runs], [[leaf for k in run for leaf in under[k]] for run in runs]
    return nodes[0], proofs


def test_manifest_matches_plain_trees(spark, folder, documents):
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = defaultdict(list)
    for doc_id, text, lang, source, n_chars in sorted(documents):
        trees[lang].append((doc_id, sha("".join(map(part, (doc_id, source, lang, n_chars, text)))), text))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    below = {lang: plain_tree([leaf for _, leaf, _ in trees[lang]]) for lang in order}
    root, above = plain_tree([below[lang][0] for lang in order])
    found = by_id(queries.document_manifest(spark, folder).collect())
    assert len(found) == len(documents)
    failed = 0
    for number, lang in enumerate(order):
        subroot, proofs = below[lang]
        for (doc_id, leaf, text), proof in zip(trees[lang], proofs):
            row = found[doc_id]
            true = zlib.crc32(str(doc_id).encode()) % 3 != 0 or not re.search("[A-Z]", text or "")
            assert (row["leaf"], row["subroot"], row["root"], row["proof_sha256"]) == (leaf, subroot, root, sha(proof + above[number]))
            assert row["verified"] == true == (row["folded_root"] == root)
            failed += not true
    assert failed


def test_likeness_to_the_benchmark_matches_plain_counts(spark, folder, documents):
    def features(text):
        own = words(text)
        return [zlib.crc32(f.encode()) % 10000 for f in own + [f"{a} {b}" for a, b in zip(own, own[1:])]]

    here, there = Counter(b for _, text, *_ in documents for b in features(text)), Counter(b for _, text in ITEMS for b in features(text))
    size, target = here.total(), there.total()
    gain = [math.floor(1000 * math.log((there[b] + 1) * (size + 10000) / ((here[b] + 1) * (target + 10000)))) for b in range(10000)]
    expected, open_ = {}, []
    for doc_id, text, *_ in documents:
        own = features(text)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(sha(f"7:{doc_id}")[:8], 16)
        expected[doc_id] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
        if len(words(text)) >= 20:
            open_.append(doc_id)
    drawn = sorted(open_, key=lambda d: (-expected[d][2], d))[: 25 * len(open_) // 100]
    ranks = {d: n for n, d in enumerate(drawn, 1)}
    found = by_id(queries.benchmark_like_documents(spark, folder).collect())
    assert {d: [r["n_features"], r["weight"], r["score"], r["rank"]] for d, r in found.items()} == {d: [*e, ranks.get(d)] for d, e in expected.items()}


def test_benchmark_passages_match_plain_search(spark, folder, documents):
    windows = {}
    for item_id, text in ITEMS:
        own = words(text)
        for k in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[k : k + 10]), set()).add(item_id or "")
    found = by_id(queries.benchmark_passages(spark, folder).collect())
    for doc_id, text, *_ in documents:
        own, hit, items = words(text), set(), set()
        for window, names in windows.items():
            for k in range(len(own) - len(window) + 1):
                if own[k] == window[0] and tuple(own[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    items |= names
        row = found[doc_id]
        assert (row["n_words"], row["n_hit"], row["n_items"], row["contaminated"]) == (len(own), len(hit), len(items), bool(hit)), text
        assert row["items_sha256"] == sha(",".join(sorted(items)))


def test_mix_takes_each_sources_target(spark, folder, documents):
    sizes, of_source = {}, Counter()
    for doc_id, text, _, source, _ in documents:
        sizes[doc_id] = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        of_source[source] += sizes[doc_id]
    order = sorted(of_source, key=lambda s: (s is None, s or ""))
    weights, target, left = dict(zip(order, [5, 2, 1] * 9)), {}, 1.5 * of_source.total()
    while over := [s for s in order if s not in target and left * weights[s] / sum(weights[o] for o in order if o not in target) > 2 * of_source[s]]:
        target |= {s: 2.0 * of_source[s] for s in over}
        left = 1.5 * of_source.total() - sum(target.values())
    open_ = sum(weights[s] for s in order if s not in target)
    target |= {s: left * weights[s] / open_ for s in order if s not in target}
    found, taken = by_id(queries.source_mix(spark, folder).collect()), Counter()
    for doc_id, _, _, source, _ in documents:
        row = found[doc_id]
        assert (row["size"], row["source_size"], row["target"]) == (sizes[doc_id], of_source[source], pytest.approx(target[source]))
        assert row["taken"] <= 2 * row["size"]
        taken[source] += row["taken"]
    assert all(abs(taken[s] - target[s]) <= 30 for s in order)


def test_shards_are_gapless_and_grow_by_moving_to_the_new_one(spark, folder, documents):
    found, slots = by_id(queries.document_shards(spark, folder).collect()), defaultdict(list)
    for doc_id, text, *_ in documents:
        row = found[doc_id]
        assert (row["size"], row["text_crc32"]) == (len((text or "").encode()) + 1, None if text is None else zlib.crc32(text.encode()))
        assert row["grown_shard"] in (row["shard"], 8)
        slots[row["shard"]].append(row["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(8))


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def exact_formats(text):
    """(kind, start, end) straight from the formats' definitions."""
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        yield "email", *m.span()
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(p.lstrip("0")[3:] == "" and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield "phone", *m.span()


def test_exact_personal_data_matches_its_formats(spark, folder, documents):
    found = by_id(queries.document_personal_data(spark, folder).collect())
    for doc_id, text, *_ in documents:
        spans = list(exact_formats(text or ""))
        counts, row = Counter(k for k, _, _ in spans), found[doc_id]
        assert [row[f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [counts[k] for k in ("email", "ip", "card", "phone")], text
        listed = [":".join(map(str, s)) for s in spans]
        assert row["base_sha256"] == sha(",".join(listed)) and set(listed) <= set(row["spans"].split(",")) | {""}


def test_license_phrases_match_plain_search(spark, folder, documents):
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    found = by_id(queries.document_licenses(spark, folder).collect())
    for doc_id, text, *_ in documents:
        own, places, labels = words(text), [], set()
        for label, phrase in phrases.items():
            for k in range(len(own)):
                if own[k : k + len(phrase.split())] == phrase.split():
                    places.append(k)
                    labels.add(label)
        row = found[doc_id]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (len(own), len(places), min(places, default=None), max(places, default=None)), text
        assert row["base_labels"] == ",".join(sorted(labels)) and labels <= set(row["labels"].split(",")) | {""} and 0 <= row["score"] <= 1


def test_empty_tables_give_empty_results(spark, folder, tmp_path):
    for table in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    for query in (queries.packed_documents, queries.document_manifest, queries.benchmark_like_documents, queries.benchmark_passages, queries.source_mix, queries.document_shards, queries.document_personal_data, queries.document_licenses):
        assert query(spark, str(tmp_path)).count() == 0
