"""Tokenizing, packing, deduplication, licenses and toxicity on small made-up texts."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import textwrap
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedworks.llm import (bpe, exact_dedup, license_scan, packing, repeats, simhash,
                           suffix_array, toxicity)
from feedworks.llm.inputs import tokenizer_file

DOCS = "doc_id long, text string, kept int, row string"
PIECES = ["a", "the ", "THE", "é", "é", "ß", "İ", "Σ", "漢字", "😀", "  ", "\n\t", "\x85", "\x1c", "²",
          "'s", "12", "=-=", "<|endoftext|>", "</w>", "\x00", "€"]


def odd_rows() -> list[tuple]:
    """Null and empty texts, a null id, repeated rows, ties and a very long text, all made up."""
    return [(0, None, 1, "x"), (1, "", 1, None), (2, "a b  c", 1, "x"), (2, "a b  c", 1, "x"), (3, "a b\nc", 2, ""),
            (None, "a b c", 3, "z"), (4, " a b c", 4, ""), (5, "word " * 30_000, 5, ""), (6, "a" * 900, 6, "")]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_and_decoding_equal_the_tokenizers_library(name):
    rng, path = random.Random(1), tokenizer_file(name)
    codec, library = bpe.codec_of(path), Tokenizer.from_file(path)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 12))) for _ in range(3000)]
    for text in [*texts, "ab" * 3000, "=" * 2000, "thing" * 900]:
        want = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == want, text
        assert codec.decode(want) == library.decode(want, skip_special_tokens=False)


def test_encoded_documents_have_digests(spark):
    path = tokenizer_file("word_bpe_49k.json")
    rows = bpe.encode_decode(spark.createDataFrame(odd_rows(), DOCS), path).collect()
    assert len(rows) == 9
    empty = hashlib.sha256(b"").hexdigest()
    assert {r["decoded_sha256"] for r in rows if r["doc_id"] in (0, 1)} == {empty}
    ids = np.array(Tokenizer.from_file(path).encode("a b c", add_special_tokens=False).ids, "<u4")
    assert {r["ids_sha256"] for r in rows if r["doc_id"] == 3} == {hashlib.sha256(ids.tobytes()).hexdigest()}


def test_packing_cuts_every_document_into_powers_of_two(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = packing.pack(spark.createDataFrame(odd_rows(), DOCS), path, with_ids=True).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    assert all(r["length"] == 1 << r["bucket"] <= 1024 and r["offset"] == 0 for r in rows)
    library = Tokenizer.from_file(path)
    for doc_id, text, *_ in odd_rows():
        if doc_id in (2, None):
            continue
        own = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["start"])
        ids = [i for r in own for i in r["ids"]]
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] for r in own)
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([], DOCS), path, longest=1000)


def test_workers_drop_the_codec_when_encoding_is_done(spark):
    def codecs(batches):
        import gc

        import pyarrow as pa
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [sum(type(x).__name__ == "BpeCodec" for x in gc.get_objects())]})

    docs = spark.createDataFrame(odd_rows(), DOCS)
    for job in (packing.pack(docs, tokenizer_file("byte_bpe_50k.json")),
                bpe.encode_decode(docs, tokenizer_file("word_bpe_49k.json"))):
        assert job.count()
        assert {r["n"] for r in spark.range(0, 8, 1, 8).mapInArrow(codecs, "n long").collect()} == {0}


def test_exact_dedup_keeps_one_row_of_each_text(spark):
    rows = odd_rows() + [(k, "hot  text", 0, "") for k in range(100, 900)]
    docs = spark.createDataFrame(rows, DOCS).repartition(7)
    marks = exact_dedup.mark_copies(docs, docs.columns).collect()
    groups = collections.defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "")].append(r[0])
    assert len(marks) == len(rows) and sum(m["kept"] for m in marks) == len(groups)
    for m in marks:
        own = groups[re.sub(r"[\x20\x09-\x0D]+", " ", m["row"]["text"] or "")]
        assert m["keep_id"] == min(i for i in own if i is not None) and m["group_size"] == len(own)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_simhash_links_equal_brute_force(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdef", k=4)) for _ in range(50)]
    rows = odd_rows()
    for k in range(10, 200, 3):
        text = rng.choices(words, k=120)
        for j in range(3):  # near copies differ in one word
            text[rng.randrange(120)] = rng.choice(words)
            rows.append((k + j, " ".join(text), 0, ""))
    got = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    prints = {i: simhash.fingerprint(t) for i, t, *_ in rows}
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = [i for i in prints if i is not None]
    for a in ids:
        for b in ids:
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    assert len(got) == len(rows) and len({root(i) for i in ids}) < len(ids)
    for r in got:
        if r["doc_id"] is not None:
            assert (r["fingerprint"], r["component_id"]) == (f"{prints[r['doc_id']]:016x}", root(r["doc_id"]))


def test_fingerprint_by_its_definition():
    for text in ("One Two  three\tfour", "É é", "two words", "x " * 40):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) == want
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_golay_keys_meet_within_two_bits():
    rng = random.Random(3)
    for _ in range(3000):
        a = rng.getrandbits(23)
        b = a ^ 1 << rng.randrange(23) ^ 1 << rng.randrange(23)
        keys = simhash.golay_keys(np.array([a, b]))
        assert set(keys[0]) & set(keys[1])


def test_close_pairs_of_dense_groups_are_complete(monkeypatch):
    prints = np.array([1 << a | 1 << b for a in range(40) for b in range(a)], np.uint64)
    groups = np.zeros(len(prints), np.int64)
    plain = {tuple(sorted(p)) for p in zip(*map(np.ndarray.tolist, simhash.close_pairs(groups, prints)))}
    monkeypatch.setattr(simhash, "DENSE_RUN", 10)
    dense = {tuple(sorted(p)) for p in zip(*map(np.ndarray.tolist, simhash.close_pairs(groups, prints)))}
    assert plain == dense and plain


def test_suffix_array_sorts_suffixes():
    rng = random.Random(4)
    for _ in range(2000):
        text = rng.choices(range(rng.randint(1, 5)), k=rng.randint(0, 25))
        assert suffix_array.suffix_array(np.array(text, int)).tolist() == sorted(
            range(len(text)), key=lambda i: text[i:])


def removed_by_brute_force(rows, length):
    seen = collections.Counter(b[p:p + length] for _, t, *_ in rows for b in [(t or "").encode()]
                               for p in range(len(b) - length + 1))
    out = []
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if seen[data[p:p + length]] > 1:
                gone[p:p + length] = b"\1" * length
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = len(re.findall(b"\1+", gone))
        out.append((doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdé", k=5)) for _ in range(200)]

    def some(n):
        return " ".join(rng.choices(words, k=n))

    passages = [some(70) for _ in range(4)]
    rows = [r for r in odd_rows() if r[0] != 5] + [(7, "x" + "ab" * 500, 0, ""), (8, some(41) * 3, 0, "")]
    rows += [(k, some(rng.randint(0, 50)) + rng.choice(passages)[rng.randint(0, 60):] + some(20), 0, "")
             for k in range(20, 60)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    got = sorted((tuple(r) for r in repeats.measure_repeats(docs).collect()), key=str)
    assert got == removed_by_brute_force(rows, 400)
    cut = repeats.cut_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == len(rows)


def test_licenses_are_found_in_other_dress(spark):
    known = license_scan.known_licenses(spark)
    texts = {r["license_id"]: r["text"] for r in known.collect()}
    rows = [(10, "Copyright (c) 2020 Someone\n\n" + texts["MIT"].upper(), 0, ""),
            (11, texts["Apache-2.0"].replace("icense", "icence").replace("\n", "\r\n"), 0, ""),
            (12, texts["MIT"] + "\nand more", 0, "")]
    got = license_scan.find_licenses(spark.createDataFrame(odd_rows() + rows, DOCS), known).collect()
    found = {r["doc_id"]: r["license_id"] for r in got if r["license_id"]}
    assert len(got) == 12 and found == {10: "MIT", 11: "Apache-2.0"}


def test_every_known_license_is_found_and_copyleft_is_known(spark):
    known = license_scan.known_licenses(spark)
    texts = {r["license_id"]: r["text"] for r in known.collect()}
    older = texts["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301",
                                     "59 Temple Place, Suite 330, Boston, MA  02111-1307")
    end = "END OF TERMS AND CONDITIONS"
    more = [("GPL-2.0", older), *((k, texts[k].split(end)[0] + end) for k in ("GPL-3.0", "LGPL-2.1", "Apache-2.0"))]
    assert older != texts["GPL-2.0"] and {"LGPL-3.0", "MPL-2.0", "GFDL-1.3"} < set(texts)
    rows = [*texts.items(), *((k, t.upper()) for k, t in texts.items()), *more]
    docs = spark.createDataFrame([(k, t) for k, (_, t) in enumerate(rows)], "doc_id long, text string")
    got = {r["doc_id"]: r["license_id"] for r in license_scan.find_licenses(docs, known).collect()}
    assert [got[k] for k in range(len(rows))] == [name for name, _ in rows]


def test_licenses_are_found_however_signed_and_wrapped(spark):
    """The signatures are made up."""
    known = license_scan.known_licenses(spark)
    texts = {r["license_id"]: r["text"] for r in known.collect()}
    rows = [(name, f"{sign} 2020 Someone\n\n{texts[name]}") for name in ("MIT", "ISC")
            for sign in ("©", "(c)", "Copyright:", "Copyright (c)", "* Copyright ©")]
    for name in ("GFDL-1.2", "GFDL-1.3", "GPL-3.0", "Apache-2.0", "MPL-2.0"):
        for width in (50, 200):
            parts = re.split(r"\n\s*\n", texts[name])  # long paragraphs only, as headings keep their lines
            wrapped = [textwrap.fill(p, width) if len(p) > 250 else p for p in parts]
            rows.append((name, "\n\n".join(wrapped)))
    docs = spark.createDataFrame([(k, t) for k, (_, t) in enumerate(rows)], "doc_id long, text string")
    got = {r["doc_id"]: r["license_id"] for r in license_scan.find_licenses(docs, known).collect()}
    assert [got[k] for k in range(len(rows))] == [name for name, _ in rows]


def test_cosines_with_examples_equal_a_plain_computation(spark):
    """Made-up texts; blocks of examples are skipped, but never one that holds a nearest example."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(400)]
    texts = {k: " ".join(rng.choices(words[:rng.choice([40, 400])], k=rng.randint(1, 90))) for k in range(400)}
    docs = spark.createDataFrame([*texts.items(), (1000, None), (1001, "zzz")], "doc_id long, text string")
    known = {k: int(k % 3 == 0) for k in range(300)}
    index = toxicity.fit(docs, spark.createDataFrame(list(known.items()), "doc_id long, toxic int"))
    counts = {k: toxicity.term_counts(texts[k]) for k in index.ids.tolist()}
    clean = [c for k, c in counts.items() if not known[k]]
    seen = collections.Counter(term for c in clean for term in c)
    terms = set().union(*counts.values())

    def vector(text):
        weights = {t: (1 + np.log(n)) * np.log(1 + len(clean) / (1 + seen[t]))
                   for t, n in toxicity.term_counts(text).items() if t in terms}
        length = np.sqrt(sum(w * w for w in weights.values()))
        return {t: w / length for t, w in weights.items()}

    examples = {k: vector(texts[k]) for k in counts}
    together = list(index.nearest([texts[k] for k in range(300, 400)]))
    for k in range(300, 400):
        mine = vector(texts[k])
        want = sorted((sum(w * theirs.get(t, 0) for t, w in mine.items()) for theirs in examples.values()), reverse=True)
        places, near = next(index.nearest([texts[k]]))
        assert np.array_equal(places, together[k - 300][0]) and np.array_equal(near, together[k - 300][1])
        assert np.allclose(near, [w for w in want[:toxicity.NEIGHBOURS] if w > 0], atol=1e-5)
    assert len(counts) > 200 and [len(places) for places, _ in index.nearest(["zzz", None])] == [0, 0]


def test_toxicity_on_held_out_documents(spark):
    """Made-up texts; three invented words stand for toxic ones."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefg", k=6)) for _ in range(300)]
    rows, labels = odd_rows(), [(None, 1), (0, None)]
    for k in range(100, 900):
        toxic = k % 5 == 0
        text = rng.choices(words, k=60) + rng.choices(["zork", "zorkish", "quuxer"], k=3) * toxic
        rng.shuffle(text)
        rows.append((k, " ".join(text), 0, ""))
        labels.append((k, int(toxic)))
    docs = spark.createDataFrame(rows, DOCS)
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    scored = toxicity.score_texts(docs, toxicity.fit(docs, known))
    got = scored.select("row.doc_id", "score", toxicity.is_held_out(F.col("row.doc_id")).alias("held")).collect()
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got)
    held = [r for r in got if r["held"] and (r["doc_id"] or 0) >= 100]
    right = sum((r["score"] >= 0.3) == (r["doc_id"] % 5 == 0) for r in held)
    assert right >= 0.97 * len(held) > 100
    assert toxicity.drop_toxic(docs, known).columns == docs.columns
    none = toxicity.fit(docs, known.filter("false"))
    assert toxicity.score_texts(docs, none).filter("score > 0").count() == 0


def test_toxicity_finds_copies_of_examples_with_rare_words_only(spark):
    """Made-up texts; every word of the toxic ones stands in one example only."""
    ids = [k for k in range(100) if zlib.crc32(str(k).encode()) % 4 != 2]
    texts = {k: " ".join(f"{chr(97 + k % 26)}{k}x{j}" for j in range(20)) for k in ids}
    docs = spark.createDataFrame([*texts.items(), (1000, texts[ids[0]])], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 30)) for k in ids], "doc_id long, toxic int")
    copy = toxicity.score_texts(docs, toxicity.fit(docs, labels)).filter("row.doc_id = 1000").first()
    nearest = copy["evidence"][0]
    assert (nearest["doc_id"], nearest["toxic"]) == (ids[0], 1) and nearest["similarity"] > 0.9999


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (bpe.encode_decode(docs, path), packing.pack(docs, path), exact_dedup.drop_copies(docs),
                   simhash.drop_near_duplicates(docs), repeats.cut_repeats(docs)):
        assert result.count() == 0
