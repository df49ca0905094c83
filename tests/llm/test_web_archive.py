"""Odd responses: character sets, unclosed tags, repeated headers, packed bodies.
All pages are made up for the tests."""

import gzip
import time
import zlib

import pytest

from fleetscope.llm import web_archive


def derived(body, *headers):
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode("latin-1") + body
    return {kind: out.decode() for kind, _, out in web_archive.derive({}, block)}


@pytest.mark.parametrize("charset", ["idna", "undefined", "unicode_escape", "punycode", "hex", "rot13", "no-such", "utf-16", "latin-1"])
def test_any_charset_name_gives_a_text(charset):
    found = derived(b"<p>caf\xe9 \\ud800 x</p>", f"Content-Type: text/html; charset={charset}")
    assert set(found) == {"metadata", "conversion"}
    assert ("café" in found["conversion"]) == (charset == "latin-1")


@pytest.mark.parametrize("tag", ["<script>", "<!--", "<title>", "<title", "<p", "<a ", "<head>x</head", "<a href", "<style>x</script>"])
def test_unclosed_tags_take_linear_time(tag):
    started = time.process_time()
    derived(tag.encode() * (1_000_000 // len(tag)) + b">", "Content-Type: text/html")
    assert time.process_time() - started < 5


def test_hidden_elements_go_and_unclosed_ones_stay():
    page = "<head><title> A &amp;\nb </title></head>one<!-- x --><SCRIPT>y</script >two<p>three<style>four<!--five"
    found = derived(page.encode(), "Content-Type: text/html")
    assert found["conversion"].split("\n") == ["one two", "threefour<!--five"]
    assert "title: A & b\r\n" in found["metadata"]


def test_repeated_headers_stay():
    found = derived(b"x", "Content-Type: text/plain", "Set-Cookie: a=1", "Set-Cookie: b=2")
    assert "http-set-cookie: a=1\r\nhttp-set-cookie: b=2\r\n" in found["metadata"]


def test_packed_bodies_are_unpacked():
    text, kind = b"some words " * 9, "Content-Type: text/plain"
    packed = gzip.compress(text)
    chunks = b"".join(b"%x;a=b\r\n%s\r\n" % (len(part), part) for part in (packed[:7], packed[7:])) + b"0\r\n\r\n"
    assert derived(chunks, kind, "Transfer-Encoding: chunked", "Content-Encoding: gzip")["conversion"] == text.decode()
    for body in (zlib.compress(text), zlib.compress(text, wbits=-15)):
        assert derived(body, kind, "Content-Encoding: deflate")["conversion"] == text.decode()
    assert derived(text, kind, "Transfer-Encoding: chunked", "Content-Encoding: gzip")["conversion"] == text.decode()
