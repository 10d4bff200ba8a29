"""Byte-pair encoding and decoding of whole texts.

``BpeCodec`` reads a ``tokenizer.json`` file and gives the ids that its merge rules define.

* **Encoding.**  An Aho-Corasick automaton over all tokens finds the longest token that starts at
  each place of a word.  The encoder takes the longest one, steps to shorter prefixes when two
  neighbours are incompatible (some merge across their border would have come first), and goes back
  when no token fits.  Every place is given up at most once, so the work is linear in the word.
* **Decoding.**  All token texts lie in one byte string; an offset table gives the place of each.

Words repeat, so their ids are kept in a bounded cache while a Python worker encodes.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The split pattern of a byte-level pre-tokenizer that names none itself.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NEVER = 1 << 40
CACHED_WORDS = 1_000_000
CACHED_LENGTH = 64
# Texts with other characters are left to the tokenizer's own normalizer and splitter.  Within
# these, the classes of the standard library's expressions equal the Unicode properties.
RARE = re.compile("[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f\u2010-\u2027€]")


def common_pattern(pattern: str) -> str:
    """A split pattern for texts without rare characters, in the faster standard syntax."""
    for property_, plain in ((r"[^\s\p{L}\p{N}]", r"(?:[^\s\w]|_)"), (r"[\p{L}]", r"[^\W\d_]"),
                             (r"\p{L}", r"[^\W\d_]"), (r"[\p{N}]", r"\d"), (r"\p{N}", r"\d")):
        pattern = pattern.replace(property_, plain)
    return pattern


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class BpeCodec:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, text: str):
        from tokenizers import Tokenizer

        spec = json.loads(text)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self._library = Tokenizer.from_str(text)
        self._lower = "Lowercase" in json.dumps(spec.get("normalizer"))
        self._nfc = "NFC" in json.dumps(spec.get("normalizer"))
        splits = [p for p in (spec["pre_tokenizer"].get("pretokenizers") or [])
                  if p["type"] == "Split"]
        self._words = re.compile(common_pattern(splits[0]["pattern"]["Regex"] if splits
                                                else BYTE_LEVEL_PATTERN))
        self._byte_text = (spec.get("decoder") or {}).get("type") == "ByteLevel"
        self._symbols = byte_symbols()
        self._table = {b: s for b, s in enumerate(self._symbols)}
        self._cut = (re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
                     if self.special else None)
        self._cache: dict[str, bytes] = {}
        self._load_merges(model["merges"])
        self._load_offsets()

    # -- tables ---------------------------------------------------------------------------

    def _load_merges(self, merges: list) -> None:
        """Halves, ranks and prefixes of all tokens, and the automaton over those reachable."""
        size = max(self.vocab.values()) + 1
        self._halves: list[tuple[int, int] | None] = [None] * size
        self._rank = [-1] * size
        self._merge: dict[tuple[int, int], int] = {}
        self._fits: dict[tuple[int, int], bool] = {}
        spelled: dict[int, str] = {}
        for token, i in self.vocab.items():
            body = token.removesuffix(self.suffix) if self.suffix else token
            if len(body) == 1:
                spelled[i] = chr(ord(body) + 0x400) if body != token else body
        reachable = dict.fromkeys(spelled, True)
        for rank, pair in enumerate(merges):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            left, right, made = self.vocab[a], self.vocab[b], self.vocab[a + b]
            if self._halves[made]:
                raise ValueError(f"two merges make the token {a + b!r}")
            self._halves[made], self._rank[made] = (left, right), rank
            self._merge[left, right] = rank
            spelled[made] = spelled[left] + spelled[right]
        for i in sorted(spelled, key=self._rank.__getitem__):
            if halves := self._halves[i]:
                reachable[i] = (reachable[halves[0]] and reachable[halves[1]]
                                and self._apart(*halves, formed=True))
        ids = {spelled[i]: i for i, good in reachable.items() if good}
        self._length = [0] * size
        self._shorter = [-1] * size
        self._found = ahocorasick.Automaton()
        for s, i in ids.items():
            self._found.add_word(s, i)
            self._length[i] = len(s)
            self._shorter[i] = next((ids[s[:n]] for n in range(len(s) - 1, 0, -1)
                                     if s[:n] in ids), -1)
        self._found.make_automaton()

    def _load_offsets(self) -> None:
        names = {i: s for s, i in self.vocab.items()} | {i: s for s, i in self.special.items()}
        back = {s: b for b, s in enumerate(self._symbols)}
        parts = []
        for i in range(max(names) + 1):
            name = names.get(i, "")
            if self._byte_text and i not in self.special.values():
                parts.append(bytes(back[c] for c in name))
            else:
                parts.append(name.encode() + b" " * (not self._byte_text))
        self._blob = np.frombuffer(b"".join(parts), np.uint8)
        self._offsets = np.cumsum([0, *map(len, parts)])

    def _apart(self, left: int, right: int, formed: bool = False) -> bool:
        """Whether no merge across the border of two tokens comes before those that made them.

        Walks back in time through the pieces at the border.  Of equal merges the leftmost comes
        first.  ``formed``: the two are merged in the end, so only earlier merges count.
        """
        left_end = right_end = self._merge[left, right] if formed else NEVER
        skip = formed
        while True:
            across = self._merge.get((left, right), NEVER)
            if not skip and across < left_end and across <= right_end:
                return False
            skip = False
            if self._rank[left] > self._rank[right]:
                left_end = self._rank[left]
                left = self._halves[left][1]
            elif self._halves[right]:
                right_end = self._rank[right]
                right = self._halves[right][0]
            else:
                return True

    # -- encoding -------------------------------------------------------------------------

    def encode_symbols(self, word: str) -> list[int]:
        """Token ids of one word, given as symbols."""
        size, length, shorter, fits = len(word), self._length, self._shorter, self._fits
        longest = [-1] * (size + 1)
        for end, i in self._found.iter(word):  # a later end is a longer token
            longest[end - length[i] + 1] = i
        out: list[int] = []
        open_ = bytearray(b"\1" * (size + 1))
        at, token, last = 0, longest[0], -1
        while at < size:
            while token >= 0:
                if open_[at + length[token]]:
                    if last < 0:
                        break
                    pair = (last, token)
                    good = fits.get(pair)
                    if good is None:
                        if len(fits) > CACHED_WORDS:
                            fits.clear()
                        good = fits[pair] = self._apart(last, token)
                    if good:
                        break
                token = shorter[token]
            if token >= 0:
                out.append(token)
                last = token
                at += length[token]
                token = longest[at]
            else:
                open_[at] = 0
                token = out.pop()
                last = out[-1] if out else -1
                at -= length[token]
                token = shorter[token]
        return out

    def _word(self, word: str) -> bytes:
        symbols = word.encode().decode("latin-1").translate(self._table)
        return self._symbol_word(symbols)

    def _symbol_word(self, symbols: str) -> bytes:
        if self.suffix:
            symbols = symbols[:-1] + chr(ord(symbols[-1]) + 0x400)
        ids = self.encode_symbols(symbols)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _plain(self, text: str) -> bytes:
        """Ids of text without special tokens, as little-endian unsigned 32-bit integers."""
        if RARE.search(text):
            if self._library.normalizer:
                text = self._library.normalizer.normalize_str(text)
            words = self._library.pre_tokenizer.pre_tokenize_str(text)
            return b"".join([self._symbol_word(w) for w, _ in words if w])
        if self._nfc:
            text = unicodedata.normalize("NFC", text)
        if self._lower:
            text = text.lower()
        words, cache = self._words.findall(text), self._cache
        out = list(map(cache.get, words))
        if None in out:
            if len(cache) > CACHED_WORDS:
                cache.clear()
            for k, w in enumerate(words):
                if out[k] is None:
                    out[k] = got = cache.get(w) or self._word(w)
                    if len(w) <= CACHED_LENGTH:
                        cache[w] = got
        return b"".join(out)

    def encode_bytes(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if not self._cut or not self._cut.search(text):
            return self._plain(text)
        return b"".join([struct.pack("<I", self.special[part]) if part in self.special
                         else self._plain(part) for part in self._cut.split(text) if part])

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_bytes(text), "<u4").tolist()

    # -- decoding -------------------------------------------------------------------------

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        """UTF-8 of the decoded text: bytes joined, or token names with a space between."""
        if not len(ids):
            return b""
        starts = self._offsets[ids]
        lengths = self._offsets[ids.astype(np.int64) + 1] - starts
        ends = np.cumsum(lengths)
        places = np.repeat(starts - ends + lengths, lengths)
        places += np.arange(len(places))
        out = self._blob[places].tobytes()
        if self._byte_text:
            return out.decode("utf-8", "replace").encode()
        return out[:-1]

    def decode(self, ids: list[int]) -> str:
        return self.decode_bytes(np.asarray(ids, np.int64)).decode()


def codec_of(path: str) -> BpeCodec:
    """The codec of a vocabulary file."""
    with open(path, encoding="utf-8") as f:
        return BpeCodec(f.read())


class SharedCodec:
    """The codec of a vocabulary file that every executor can open, as the value of a broadcast variable.

    Only the path is sent.  Each Python worker builds the codec once and drops it, with the words it holds, when the worker
    goes on to tasks that do not use the variable.
    """

    def __init__(self, path: str):
        self.path = path

    def __getstate__(self):
        return {"path": self.path}

    @cached_property
    def codec(self) -> BpeCodec:
        return codec_of(self.path)


def encode_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document.

    ``tokenizer`` is the path of a ``tokenizer.json`` that every executor can open.  A null text
    counts as empty: no tokens and the digests of nothing.  Repeated rows give repeated results.
    Columns other than ``doc_id`` and ``text`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(SharedCodec(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value.codec
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for text in batch.column(1):
                ids = codec.encode_bytes(text.as_py() or "")
                counts.append(len(ids) // 4)
                ids_sha.append(hashlib.sha256(ids).hexdigest())
                decoded = codec.decode_bytes(np.frombuffer(ids, "<u4"))
                text_sha.append(hashlib.sha256(decoded).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()),
                 pa.array(text_sha, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, "
                                "decoded_sha256 string")


def encode_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document with the word-level vocabulary of ``TOKENIZER_DIR``."""
    from feedworks.llm.inputs import table, tokenizer_file

    return encode_decode(table(spark, root, "documents"),
                         tokenizer or tokenizer_file("word_bpe_49k.json"))
