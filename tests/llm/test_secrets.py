"""Secrets against plain pattern searches, and tokens with right and wrong checksums.

All credentials here are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib

from starloom.llm import secrets
from starloom.llm.secrets import BASE58, BASE62, BECH32

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
PIECES = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", " ", ":", "=", '"', "'", "é", "🙂", "ſecret",
          "AKIA", "ABCDEFGHIJ0123456789", "deadbeef", "0123456789abcdef", "DEAD", "x", "-", "abc123", "\n"]


def spans_by_search(text: str) -> list[tuple]:
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def spans(text: str) -> list[tuple]:
    return [tuple(s.values()) for s in secrets.secrets_in(text.encode())]


def test_unchecked_kinds_are_those_of_a_plain_search():
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choices(PIECES, k=rng.randint(0, 14)))
        assert spans(text) == spans_by_search(text), text


def with_crc(beginning: str, payload: str) -> str:
    value, digits = zlib.crc32(payload.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = chr(BASE62[digit]) + digits
    return beginning + payload + digits


def with_base58(data: bytes) -> str:
    data += hashlib.sha256(hashlib.sha256(data).digest()).digest()[:4]
    value, text = int.from_bytes(data, "big"), ""
    while value:
        value, digit = divmod(value, 58)
        text = chr(BASE58[digit]) + text
    return text


def test_tokens_count_only_with_the_right_checksum():
    payload = "MadeUpForThisTest0123456789abc"
    private_key = with_base58(bytes.fromhex("0488ade4") + bytes(range(74)))
    assert private_key.startswith("xprv") and len(private_key) == 111
    for kind, token in [("github", with_crc("ghp_", payload)), ("npm", with_crc("npm_", payload)), ("xprv", private_key)]:
        assert spans(f"ü {token}.") == [(kind, 2, 2 + len(token))]
        wrong = token[:-1] + ("1" if token[-1] != "1" else "2")
        assert spans(f"ü {wrong}.") == [] and spans(token + "1") == [], kind


def test_one_wrong_character_breaks_a_bech32_checksum():
    def fits(text):
        return secrets.bech32_fits(re.match(b".+", text))

    # Both texts are the format's own examples.
    for text in (b"A12UEL5L", b"abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"):
        assert fits(text)
        for i in range(text.index(b"1") + 1, len(text)):
            for other in BECH32[:4]:
                changed = text.lower()[:i] + bytes([other]) + text.lower()[i + 1:]
                assert fits(changed) == (changed == text.lower())


def test_odd_rows_have_no_secrets_or_their_own(spark):
    rows = [(1, None, "x"), (2, "", "x"), (None, "token: abcdef", None), (3, "é" * 400_000 + " secret=123456", "y"),
            (3, "é" * 400_000 + " secret=123456", "y")]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, secrets string"))
    assert sorted((r.doc_id or 0, [tuple(s) for s in r.secrets]) for r in found.collect()) == [
        (0, [("assign", 0, 13)]), (1, []), (2, []),
        (3, [("assign", 400_001, 400_014)]), (3, [("assign", 400_001, 400_014)])]
    assert secrets.find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
