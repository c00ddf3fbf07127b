"""Test secret detection under arbitrarily nested encodings. All credentials in this module are fake."""

import base64
import bz2
import gzip
import json
import lzma
import random
import re
import zlib
from itertools import product
from urllib.parse import quote, quote_plus

import pytest

from panelcast.llm import secret_scan
from panelcast.llm.decoders import DecodedSegment
from panelcast.llm.secret_scan import (
    UNDECODED,
    SecretPattern,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_df,
    sorted_rows,
    random_text,
    with_clashing_columns,
)

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0FOR0TESTS"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PLAINTEXT_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def make_compressed_encoder(compress):
    return lambda text: base64.b64encode(compress(text.encode())).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "escapes": lambda text: "".join(f"\\u{ord(character):04x}" for character in text),
    "references": lambda text: "".join(f"&#{ord(character)};" for character in text),
    "full width": lambda text: text.translate(
        {code: code + 0xFEE0 for code in range(0x21, 0x7F)}
    ),
    "zero width": "\u200b".join,
    "base64": make_compressed_encoder(bytes),
    "url-safe": lambda text: base64.urlsafe_b64encode(b"\xff\xfe" + text.encode())
    .decode()
    .rstrip("="),
    "wrapped": lambda text: base64.encodebytes(b"." * 50 + text.encode())
    .decode()
    .strip(),
    "gzip": make_compressed_encoder(gzip.compress),
    "zlib": make_compressed_encoder(zlib.compress),
    "bzip2": make_compressed_encoder(bz2.compress),
    "xz": make_compressed_encoder(lambda content: lzma.compress(content, preset=0)),
}


def find_plaintext_secrets(text):
    matches = [
        (match.start(group), rule_index, kind, match.end(group))
        for rule_index, (kind, (regex, group, min_length)) in enumerate(
            PLAINTEXT_RULES.items()
        )
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end, []) for start, _, kind, end in sorted(matches)]


def scan(text, scanner=SecretScanner()):
    encoded = text.encode()
    return [
        (kind, encoded[start:end].decode(), encodings)
        for kind, start, end, encodings in scanner.scan(encoded)
    ]


def test_plaintext_secrets_and_edge_cases_match_reference_regexes(spark):
    parts = [
        "token",
        "API_KEY",
        "apikey",
        "ſecret",
        "passwd",
        "é😀",
        "AKIA",
        "0123abcd",
        "XYZ789Q",
        *' =:"\n',
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=80)) for _ in range(300)]
    texts += [
        None,
        "",
        "token=secret: abcdefghijklmn",
        f"{random_text(0, 200_000)} é {FAKE_ACCESS_KEY}",
    ]
    rows = [
        *enumerate(texts),
        (None, FAKE_ACCESS_KEY),
        (0, FAKE_ACCESS_KEY),
        (0, FAKE_ACCESS_KEY),
    ]
    scanned_rows = find_secrets(
        with_clashing_columns(create_df(spark, rows), "secrets")
    ).collect()
    actual = [
        (row.doc_id, [tuple(secret) for secret in row.secrets]) for row in scanned_rows
    ]
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, find_plaintext_secrets(text)) for doc_id, text in rows
    )
    assert {secret.kind for row in scanned_rows for secret in row.secrets} == set(
        PLAINTEXT_RULES
    )
    assert_extra_columns_preserved(scanned_rows[0])


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_nested_encodings_are_decoded_and_span_covers_secret(depth):
    for names in product(ENCODERS, repeat=depth):
        payload = f"id {FAKE_ACCESS_KEY};"
        for name in names:
            payload = ENCODERS[name](payload)
        text = f"é before ({payload}) after"
        spans = [
            span
            for kind, span, encodings in scan(text)
            if kind == "access" and encodings
        ]
        assert spans and all(span in payload for span in spans), names
        assert not any(
            kind == "access" for kind, *_ in scan(text.replace(spans[0], " "))
        ), names


def test_spans_map_to_exact_source_offsets():
    assert scan("get /?q=1&Token%3Dmade%2Dup%2Dvalue&x") == [
        ("assign", "made%2Dup%2Dvalue", ["url"])
    ]
    assert scan(quote_plus("secret = made-up-value")) == [
        ("assign", "made-up-value", ["url"])
    ]
    assert scan(json.dumps(json.dumps({"password": "made-up-value"}))) == [
        ("assign", "made-up-value", ["unicode"])
    ]
    blob = make_compressed_encoder(bytes)(f"six by{FAKE_ACCESS_KEY}X tail")
    for prefix in ("", "a", "a/", "v1/"):
        assert scan(f"see {prefix}{blob}") == [("access", blob[8:36], ["base64"])]
    ((_, _, encodings),) = scan(ENCODERS["url"](ENCODERS["gzip"](FAKE_ACCESS_KEY)))
    assert encodings == ["url", "base64", "gzip"]
    assert scan(f"50%25 {FAKE_ACCESS_KEY}") == [("access", FAKE_ACCESS_KEY, [])]


def test_decoding_depth_is_unlimited():
    escaped = encoded = "token=made-up-value"
    for _ in range(25):
        escaped, encoded = quote(quote(escaped)), make_compressed_encoder(bytes)(
            encoded
        )
    assert scan(escaped) == [
        ("hex", "25" * 49 + "3", []),
        ("assign", "made-up-value", ["url"]),
    ]
    assert [encodings for _, _, encodings in scan(encoded)] == [["base64"] * 25]


def test_cyclic_decoding_terminates(monkeypatch):
    def decode_reversed(content, budget):
        yield DecodedSegment(
            "mirror", content[::-1], lambda start, end: (0, len(content))
        )

    monkeypatch.setattr(secret_scan, "unwrap", decode_reversed)
    assert scan(FAKE_ACCESS_KEY[::-1]) == [
        ("access", FAKE_ACCESS_KEY[::-1], ["mirror"])
    ]


def test_scans_truncated_stream_and_reports_decompression_bomb():
    truncated = base64.b64encode(
        gzip.compress(f"{FAKE_ACCESS_KEY} {random_text(0, 300)}".encode())[:-200]
    ).decode()
    bomb = base64.b64encode(gzip.compress(gzip.compress(bytes(20_000_000)))).decode()
    findings = scan(
        f"{bomb} {truncated} {FAKE_ACCESS_KEY}", SecretScanner(spare_bytes=1 << 20)
    )
    assert [(kind, len(encodings)) for kind, _, encodings in findings] == [
        (UNDECODED, 3),
        ("access", 2),
        ("access", 0),
    ]


def test_benign_encoded_text_has_no_false_positives():
    noise = base64.b64encode(random.Random(0).randbytes(300_000)).decode()
    encoded_texts = (encode(random_text(0, 50)) for encode in ENCODERS.values())
    assert (
        scan(" ".join([noise, *encoded_texts, "100% \\ud800 &nothing; x^2\n\u200b"]))
        == []
    )


def test_redacts_with_default_and_custom_patterns(spark):
    texts = [
        f"é token = '{'ab12' * 5}' or {ENCODERS['url'](FAKE_ACCESS_KEY)}.",
        "pin 1234",
        "",
        None,
    ]
    df = create_df(spark, enumerate(texts))
    redacted = [row.text for row in redact_secrets(df).sort("doc_id").collect()]
    assert redacted == ["é token = '[SECRET]' or [SECRET].", *texts[1:]]
    pin_scanner = SecretScanner((SecretPattern("pin", rb"pin (\d+)", group=1),))
    assert (
        redact_secrets(df, pin_scanner, "*").where("doc_id = 1").first().text == "pin *"
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_secrets(create_df(spark, [])).collect()
        == redact_secrets(create_df(spark, [])).collect()
        == []
    )
