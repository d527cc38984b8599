"""Secrets in text: known formats, and strings too novel for their surroundings.

Three formats are found by pattern: assignments to names such as
``password`` or ``api_key``, access key ids and long hexadecimal strings.

Other secrets have no format, but they do not compress.  Wherever a word
such as ``credential`` or ``bearer`` announces a secret, the strings that
follow are candidates.  Each is compressed together with the text around it
by a zstandard compressor primed with a dictionary of code, identifiers and
ordinary text.  The bytes that the candidate adds, divided by what random
strings of its length and alphabet add in the same place, are its novelty:
known names and words come almost free, secrets cost as much as random
strings.  So do short names that the dictionary lacks; these are told apart by
their pairs of characters, which are those of ordinary text.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
NOVEL = "novel"
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+))""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Words without which ``ASSIGN`` cannot match.
ASSIGN_WORDS = ("passw", "secret", "token", "api")
#: Words that announce a secret, lower-cased.
CONTEXT_WORDS = ("passw", "pwd", "secret", "token", "api", "credential", "bearer", "private key",
                 "private_key", "access_key", "authorization", "client_key", "signing")
CONTEXT = re.compile("|".join(map(re.escape, CONTEXT_WORDS)))
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=~.-]{16,}")
REACH = 48                 # characters after the announcing word where a candidate may start
AROUND = 128               # characters before a candidate that it is compressed with
NOVELTY = 0.8              # share of a random string's added bytes from which a string is reported
RANDOM_STRINGS = 4         # that a candidate is compared with
#: What is judged of a candidate: its parts between dots, as in signed web tokens, and all of it.
PARTS = (re.compile(r"[^.]{16,1024}"), re.compile(r".{16,1024}"))
#: Characters that come together in the alphabets of keys; signs come alone.
ALPHABETS = ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", *"+/_=~.-")
SAMPLE_DOCUMENTS = 2000    # documents that feed the dictionary
DICTIONARY_BYTES = 32 * 1024

#: Ordinary code and identifiers, as they stand around secrets.
CODE = """
import os, sys, json, logging, requests; from typing import Optional
def get_client(config): return Client(host=config["host"], port=config["port"], timeout=30)
self.password = os.environ.get("DATABASE_PASSWORD"); token = request.headers["Authorization"]
const secretKey = process.env.SECRET_KEY; export AWS_SECRET_ACCESS_KEY=; private_key_path: /etc/ssl/private
public static final String ACCESS_TOKEN_HEADER = "X-Access-Token"; client_credentials grant_type
username: admin password: changeme example placeholder your-api-key-here your_secret_token_here
authentication authorization configuration environment application development production
get_secret_value create_access_token validate_token refresh_token_expires_in session_cookie_name
http://localhost:8080/api/v1/users https://www.example.com/index.html application/json; charset=utf-8
"""
#: Words that names in code are made of, for the pairs of letters they hold.
NAME_WORDS = """
abstract action adapter address archive array article attribute background balance binary branch buffer builder
button cache calendar callback campaign category certificate channel checkout class cluster column command comment
commit company compiler component connection constant container content context contract counter country coverage
current database default delivery dependency description device dialog dictionary directory discount document domain
download driver duplicate editor element employee encoding endpoint engine event exception exchange executor factory
feature fetch field filter folder format forward frame function generator global graph group handler header health
history image import index inventory iterator journal keyboard language layout library license listener local location
machine mapping market matrix measure member memory message method metric migration mobile model module monitor network
notification number object operator option order output package parameter parent partition payment permission person
physical platform player plugin policy position previous priority private process product profile program project
property protocol provider public purchase query queue random reader record reference region register relation release
remote report request resource response result return review route runtime sample schedule schema search section
selector sequence service shadow shipping signal snapshot source standard status storage stream string structure student
style support switch symbol system table target template temporary thread timeout toolbar transaction transfer trigger
unit update upload utility validator value variable vector vendor version video virtual visible volume window worker
"""


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the three formats by start, then kind."""
    lowered = text.lower()
    found = []
    if any(word in lowered for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


@lru_cache(1024)
def random_strings(length: int, alphabet: str) -> list[bytes]:
    """Random strings over an alphabet, the same at every call."""
    pick = random.Random(f"{length} {alphabet}")
    return ["".join(pick.choices(alphabet, k=length)).encode() for _ in range(RANDOM_STRINGS)]


def alphabet_of(value: str) -> str:
    """All characters of the groups that ``value`` draws from."""
    return "".join(group for group in ALPHABETS if not set(group).isdisjoint(value))


def pair_shares(text: bytes) -> np.ndarray:
    """How often each byte follows each other byte, as a share."""
    codes = np.frombuffer(text, np.uint8).astype(np.int64)
    pairs = np.bincount(codes[:-1] * 256 + codes[1:], minlength=1 << 16).reshape(256, 256) + 0.1
    return pairs / pairs.sum(axis=1, keepdims=True)


class NoveltyScanner:
    """Compressor that measures how much a string adds to its surroundings."""

    def __init__(self, dictionary: bytes):
        data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(
            level=19, dict_data=data, write_checksum=False, write_content_size=False, write_dict_id=False)
        names = NAME_WORDS + NAME_WORDS.title() + NAME_WORDS.upper()
        self.pair_bits = -np.log2(pair_shares(dictionary) / 2 + pair_shares((CODE + names).encode()) / 2)

    def is_readable(self, value: str) -> bool:
        """Whether ``value`` is likelier as ordinary text than as a random string.

        Signs stand between words, as spaces do.
        """
        codes = np.frombuffer(re.sub("[^A-Za-z0-9]", " ", value).encode(), np.uint8)
        return self.pair_bits[codes[:-1], codes[1:]].mean() < np.log2(len(alphabet_of(value)))

    def novelty(self, before: str, value: str) -> float:
        """Compressed bytes that ``value`` adds after ``before``, over those of random strings."""
        start = before.encode("utf-8", "replace")
        alone = len(self.compressor.compress(start))
        added = len(self.compressor.compress(start + value.encode())) - alone
        others = [len(self.compressor.compress(start + other)) - alone
                  for other in random_strings(len(value), alphabet_of(value))]
        return added * len(others) / max(1, sum(others))

    def is_novel(self, before: str, value: str) -> bool:
        """Whether any part of ``value`` is as novel as a random string."""
        return any(not self.is_readable(part[0]) and self.novelty(before, part[0]) >= NOVELTY
                   for parts in PARTS for part in parts.finditer(value))

    def spans(self, text: str, known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
        """Novel strings in sensitive context that no known span touches."""
        lowered = text.lower()
        if not any(word in lowered for word in CONTEXT_WORDS):
            return []
        if len(lowered) != len(text):      # a few letters change length in lower case
            lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text)
        taken = merged(known)
        found, at = [], 0
        following = CANDIDATE.search(text)
        for word in CONTEXT.finditer(lowered):
            last = None        # end of the latest secret; its next line may follow
            while True:
                start = max(at, word.end())
                # A candidate further on is also the first one after this word.
                if following and following.start() < start:
                    following = CANDIDATE.search(text, start)
                m = following
                if m is None:
                    return found
                if m.start() > word.end() + REACH and not (
                        last and m.start() <= last + REACH and text[last:m.start()].isspace()):
                    break
                at = m.end()
                if touches(m.span(), taken):
                    continue
                if self.is_novel(text[max(0, m.start() - AROUND):m.start()], m[0]):
                    found.append((NOVEL, *m.span()))
                    last = m.end()
        return found


def merged(spans: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """The stretches of text that spans cover, in order and apart from each other."""
    out: list[tuple[int, int]] = []
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def touches(span: tuple[int, int], stretches: list[tuple[int, int]]) -> bool:
    """Whether a span shares a character with one of the ordered stretches."""
    i = bisect_right(stretches, span[0], key=lambda s: s[1])
    return i < len(stretches) and stretches[i][0] < span[1]


def ordinary_text(documents: DataFrame, rows: int = SAMPLE_DOCUMENTS) -> bytes:
    """Dictionary of code and of short pieces from at most ``rows`` documents.

    The documents are those with the smallest hash of their id.  Pieces that
    hold a known secret are left out.
    """
    piece = max(16, DICTIONARY_BYTES // rows * 4)
    picked = documents.select("doc_id").filter("doc_id IS NOT NULL").orderBy(
        F.xxhash64("doc_id")).limit(rows).distinct()
    at = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - piece, F.lit(0)) + 1)
    pieces = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").orderBy("doc_id").select(
        F.substring("text", at.cast("int"), F.lit(piece)).alias("piece")).collect()
    text = "\n".join(r["piece"] for r in pieces if r["piece"] and not known_spans(r["piece"]))
    return text.encode("utf-8", "replace")[:DICTIONARY_BYTES] + CODE.encode()


def find_secrets(documents: DataFrame, dictionary: bytes) -> DataFrame:
    """Secrets in every whole text.

    Returns ``doc_id``, ``known`` (spans of the three formats by start, then
    kind) and ``novel`` (other strings reported for their novelty), each an
    array of ``kind``, ``start`` and ``end`` in code points.

    A NULL text counts as empty and has no spans.  Repeated rows and rows
    with a NULL ``doc_id`` are searched like any other; other columns are
    ignored.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = NoveltyScanner(dictionary)
        names = ("kind", "start", "end")
        for batch in batches:
            known, novel = [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                spans = known_spans(text)
                known.append([dict(zip(names, s, strict=True)) for s in spans])
                novel.append([dict(zip(names, s, strict=True)) for s in scanner.spans(text, spans)])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(known, span), pa.array(novel, span)],
                ["doc_id", "known", "novel"])

    spans = "array<struct<kind:string,start:int,end:int>>"
    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, known {spans}, novel {spans}")
