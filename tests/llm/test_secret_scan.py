import base64
import bz2
import gzip
import hashlib
import html
import json
import lzma
import random
import re
import zlib
from urllib.parse import quote, quote_plus

import pytest
import zstandard

from docketry.llm import queries, secret_scan
from docketry.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.llm import corpus
from tests.llm.corpus import documents

# All credentials in this file are fake test values.
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
PASSWORD_ASSIGNMENT = "password = made-up-value"


def find_plaintext_spans(text):
    key_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern = (
        key_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    matches = [
        ("assign", m)
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def b64(data: bytes | str) -> str:
    return base64.b64encode(data.encode() if isinstance(data, str) else data).decode()


def test_plaintext_findings_match_regexes_and_all_spans_are_in_bounds():
    rng = random.Random(0)
    parts = [
        "TOKEN",
        "api_key",
        "ſecret",
        "passwd",
        "=",
        ":",
        " ",
        "'",
        "é",
        "🙂",
        "\n",
        "abc",
    ]
    parts += [
        "AKIA",
        "A1B2C3D4",
        "0123456789ab",
        "%3D",
        "%25",
        "\\u0041",
        "&#61;",
        "\u200b",
        "＝",
    ]
    parts += [
        "+",
        "\\",
        '\\"',
        "\\n",
        "&amp;",
        "&quot;",
        "%u003d",
        "\0".join("token=abcdef"),
    ]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(30)))
        findings = find_secrets(text)
        assert [
            finding[:3] for finding in findings if not finding.via
        ] == find_plaintext_spans(text)
        assert all(
            0 <= finding.start < finding.end <= len(text) for finding in findings
        )


@pytest.mark.parametrize(
    ("encoded", "via"),
    [
        (quote(PASSWORD_ASSIGNMENT), ("url",)),
        (quote(quote(quote(PASSWORD_ASSIGNMENT))), ("url", "url", "url")),
        ("".join(f"\\u{ord(c):04x}" for c in PASSWORD_ASSIGNMENT), ("unicode",)),
        ("ｐass\u200bword &#61; made-up-valu&#x65;", ("unicode",)),
        (quote_plus(PASSWORD_ASSIGNMENT), ("form",)),
        (quote_plus(quote_plus(PASSWORD_ASSIGNMENT)), ("url", "form")),
        ("".join(f"%u{ord(c):04X}" for c in PASSWORD_ASSIGNMENT), ("unicode",)),
        (json.dumps('token": "made-up-value')[1:-1], ("unicode",)),
        (html.escape(html.escape('token": "made-up-value')), ("unicode", "unicode")),
        ("\0".join(PASSWORD_ASSIGNMENT), ("utf-16",)),
        (b64(PASSWORD_ASSIGNMENT), ("base64",)),
        (b64(b64(quote(PASSWORD_ASSIGNMENT + "-twice"))), ("base64", "base64", "url")),
    ],
)
def test_encoded_findings_map_back_to_source_offsets(encoded, via):
    assert find_secrets(f"é🙂\n: {encoded} end") == [
        ("assign", 5, 5 + len(encoded), via)
    ]


@pytest.mark.parametrize(
    "compress",
    [gzip.compress, zlib.compress, bz2.compress, lzma.compress, zstandard.compress],
)
def test_detects_secret_in_nested_compression(compress):
    blob = quote(
        b64(compress(gzip.compress(f"key {ACCESS_KEY} ".encode() * 30))), safe=""
    )
    findings = [
        finding
        for finding in find_secrets(f"see {blob} now")
        if finding.kind == "access"
    ]
    assert any(
        finding.via[-3:] == ("base64", "compressed", "compressed")
        for finding in findings
    )
    assert all(
        4 <= finding.start and finding.end <= 4 + len(blob) for finding in findings
    )


@pytest.mark.parametrize("prefix", ["", "x", "/v1/a_", "id-"])
def test_detects_secret_in_line_wrapped_and_prefixed_base64(prefix):
    text = (
        prefix
        + base64.encodebytes(f"{'. ' * 24}{ACCESS_KEY}{' .' * 60}".encode()).decode()
    )
    (finding,) = find_secrets(text)
    assert (
        base64.b64decode(text[finding.start : finding.end] + "=").decode() == ACCESS_KEY
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@pytest.mark.parametrize(
    ("first", "width", "gap"),
    [
        (32, 32, "\n"),
        (3, 3, "\n"),
        (6, 76, "\n"),
        (64, 64, "\n    "),
        (20, 20, " \r\n\t"),
    ],
)
def test_detects_secret_in_short_and_indented_base64_lines(first, width, gap, pack):
    for prefix_length in range(60):
        blob = b64(
            pack(f"{corpus.generate_text(1, 20)[:prefix_length]} {ACCESS_KEY}".encode())
        )
        lines = [
            blob[:first],
            *(blob[pos : pos + width] for pos in range(first, len(blob), width)),
        ]
        text = f"data: {gap.join(lines)} end"
        (finding,) = find_secrets(text)
        assert (
            finding.kind == "access"
            and 6 <= finding.start
            and finding.end <= len(text) - 4
        )
        if pack is bytes:
            assert len("".join(text[finding.start : finding.end].split())) in (27, 28)


def test_line_joining_does_not_miss_secrets_or_include_prose():
    blob = b64(PASSWORD_ASSIGNMENT)
    assert find_secrets(f"{blob}\nand so on") == [("assign", 0, len(blob), ("base64",))]
    assert find_secrets(f"{blob}\n{blob}")[-1][:3] == (
        "assign",
        len(blob) + 1,
        2 * len(blob) + 1,
    )


@pytest.mark.parametrize("path", ["", "a/", "v1/", "api/"])
def test_detects_zlib_compressed_secret_at_end_of_url_path(path):
    blob = base64.urlsafe_b64encode(
        zlib.compress(f"key {ACCESS_KEY}".encode())
    ).decode()
    text = f"x^2 https://example.org/{path}{blob}"
    (finding,) = find_secrets(text)
    assert (finding.kind, finding.via) == ("access", ("base64", "compressed"))
    assert text[finding.start : finding.end] == blob.rstrip("=")


@pytest.mark.parametrize("encoding", ["utf-16", "utf-16-le", "utf-16-be"])
def test_detects_secret_in_base64_encoded_utf16(encoding):
    (finding,) = find_secrets("run " + b64("token=abcdef".encode(encoding)))
    assert (finding.kind, finding.via) == ("assign", ("base64", "utf-16"))


def test_detects_key_split_across_base64_lines_in_json():
    wrapped = base64.encodebytes(
        f"{'. ' * 24}{ACCESS_KEY}{' .' * 60}".encode()
    ).decode()
    (finding,) = find_secrets(json.dumps({"data": wrapped}))
    assert (finding.kind, finding.via) == ("access", ("unicode", "base64"))


def test_plus_decodes_to_space_only_in_form_encoding():
    form_encoded = quote_plus(f"{PASSWORD_ASSIGNMENT} and more")
    plaintext = "token=made-up+value"
    text = f"{form_encoded}\n{plaintext}"
    assert [text[f.start : f.end] for f in find_secrets(text)] == [
        quote_plus(PASSWORD_ASSIGNMENT),
        plaintext,
    ]


def test_reports_decompression_bomb_and_ignores_corrupt_stream():
    (finding,) = find_secrets(b64(bz2.compress(bytes(40 << 20))))
    assert (finding.kind, finding.via) == ("opaque", ("base64", "compressed"))
    # This gzip stream is intentionally corrupt.
    assert find_secrets(b64(b"\x1f\x8b\x08" + bytes(range(200, 255)))) == []


def test_decoding_cycle_terminates(monkeypatch):
    def decode_reversed(data, max_bytes):
        yield "mirror", (
            data[::-1],
            lambda start, end: (len(data) - end, len(data) - start),
        )

    monkeypatch.setattr(secret_scan, "decode_once", decode_reversed)
    assert find_secrets(ACCESS_KEY[::-1] + " x") == [("access", 0, 20, ("mirror",))]


def test_redaction_removes_all_secrets(spark):
    texts = [f"token={ACCESS_KEY} and {b64(PASSWORD_ASSIGNMENT)}.", f"é {'a1' * 12}"]
    docs = corpus.with_conflicting_columns(
        documents(spark, [*texts, *corpus.make_edge_case_rows()]), "secrets"
    )
    rows = scan_secrets(redact_secrets(docs)).collect()
    unchanged_texts = [text for _, text, _ in corpus.make_edge_case_rows()]
    assert [row.text for row in rows] == [
        "[SECRET] and [SECRET].",
        "é [SECRET]",
        *unchanged_texts,
    ]
    assert all(row.secrets == [] for row in rows)
    corpus.assert_conflicting_columns_preserved(rows)
    assert scan_secrets(documents(spark, [])).collect() == []


def test_query_matches_regexes_in_single_scan(spark, data_dir):
    texts = corpus.load_sample_texts(data_dir / "sf0.01")
    result = queries.secret_spans(spark, str(data_dir / "sf0.01"))
    assert corpus.get_executed_plan(result).count("findings(") == 1
    rows = result.collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = find_plaintext_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans == serialized_spans or row.n_encoded
        kinds = [kind for kind, _, _ in spans]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            map(kinds.count, secret_scan.SECRET_KINDS)
        )
