"""The HTTP client, with answers given by a handler in the same process instead of a website."""

from __future__ import annotations

import io
import urllib.request
from email.message import Message
from urllib.response import addinfourl

import pytest

from filingdesk.sources.fetch import BACKOFF_BASE_S, PAUSE_AFTER_SUCCESS_S, TIMEOUT_S, fetch_one, http_transport

URL = "https://host.invalid/2024/QTR1/master.20240131.idx"


class Answers(urllib.request.HTTPSHandler):
    """Gives one answer after the other, (status, bytes) or an error, and keeps the requests."""

    def __init__(self, *answers):
        super().__init__()
        self.answers, self.requests = list(answers), []

    def https_open(self, request):
        self.requests.append(request)
        answer = self.answers.pop(0)
        if isinstance(answer, Exception):
            raise answer
        response = addinfourl(io.BytesIO(answer[1]), Message(), request.full_url, answer[0])
        response.msg = ""
        return response


@pytest.fixture
def website(monkeypatch):
    def answering(*answers):
        handler = Answers(*answers)
        monkeypatch.setattr(urllib.request, "_opener", urllib.request.build_opener(handler))
        return handler

    return answering


def test_a_request_names_the_client_and_returns_the_bytes_as_sent(website):
    site = website((200, b"\xef\xbb\xbf1|\xe9\r\n"))
    assert http_transport(URL, {"User-Agent": "desk (me@example.org)"}, TIMEOUT_S) == b"\xef\xbb\xbf1|\xe9\r\n"
    (request,) = site.requests
    assert (request.full_url, request.get_method(), request.timeout) == (URL, "GET", TIMEOUT_S)
    assert request.get_header("User-agent") == "desk (me@example.org)"


def test_error_pages_and_lost_connections_are_tried_again(website):
    site, waits = website((503, b"<html>busy</html>"), ConnectionResetError("lost"), (200, b"")), []
    assert fetch_one(URL, http_transport, {}, sleep=waits.append)[:3] == (b"", 3, None)
    assert waits == [BACKOFF_BASE_S, 2 * BACKOFF_BASE_S, PAUSE_AFTER_SUCCESS_S] and len(site.requests) == 3


def test_a_missing_file_is_reported_with_its_status(website):
    site = website(*[(404, b"<html>none</html>")] * 5)
    content, attempts, error, _ = fetch_one(URL, http_transport, {}, sleep=lambda _: None)
    assert content is None and attempts == 5 == len(site.requests) and "404" in error
