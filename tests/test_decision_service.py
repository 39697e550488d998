"""Test live mode against a mocked decision service. No network calls are made."""

import io
import urllib.error
import urllib.request

import pytest

from tests.example import make_use_request
from wardstone.sources.decision_service import HttpTransport, RetryPolicy

NO_BACKOFF = RetryPolicy(first_pause_seconds=0)


def test_exponential_backoff_is_capped():
    assert RetryPolicy().pauses() == [0, 1, 2, 4]
    assert RetryPolicy(attempts=7).pauses() == [0, 1, 2, 4, 8, 8, 8]


def test_http_transport_sends_payload_and_returns_error_response(monkeypatch):
    sent_requests = []

    def mock_urlopen(request, timeout):
        sent_requests.append(request)
        raise urllib.error.HTTPError(
            request.full_url, 503, "busy", {}, io.BytesIO(b"later")
        )

    monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen)
    # Dummy token used only in this test.
    monkeypatch.setenv("SERVICE_TOKEN", "not-a-real-token")
    transport = HttpTransport("https://decisions.example/v1/", "SERVICE_TOKEN")
    assert transport("rq-1", "authorize-use", '{"a": "é"}') == (503, "later")
    (request,) = sent_requests
    assert request.full_url == "https://decisions.example/v1/authorize-use"
    assert request.data.decode() == '{"a": "é"}'
    assert request.get_header("Authorization") == "Bearer not-a-real-token"
