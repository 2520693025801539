"""Making the HTTP calls of one task."""

import http.client
import io
import selectors
import urllib.error
import urllib.request
import urllib.response
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pyarrow as pa

HttpReply = tuple[int | None, str | None]

_CALLS_PER_BATCH = 1_000


@dataclass(frozen=True)
class GetRequest:
    """One GET. The headers hold the token, so they are never shown."""

    url: str
    headers: dict[str, str] = field(repr=False)
    timeout: float
    recorded: HttpReply = (None, None)
    opener: urllib.request.OpenerDirector | None = None


def _is_connection_dropped(connection: http.client.HTTPConnection) -> bool:
    """Whether the other side has closed an idle connection, which makes it readable."""
    if connection.sock is None:
        return False
    with selectors.DefaultSelector() as selector:
        selector.register(connection.sock, selectors.EVENT_READ)
        return bool(selector.select(0))


class KeepAliveConnectionPool(urllib.request.HTTPHandler, urllib.request.HTTPSHandler):
    """Keeps one connection per host open between calls, where urllib would make one for each.

    A connection that fails is given up with its call, and the next call makes a new one.
    """

    def __init__(
        self, plain=http.client.HTTPConnection, secure=http.client.HTTPSConnection
    ):
        super().__init__()
        self._kinds = {"http": plain, "https": secure}
        self._open = {}

    def http_open(self, request: urllib.request.Request) -> urllib.response.addinfourl:
        """Send a request and read all of its reply, so that the connection is free again."""
        headers = {name.title(): value for name, value in request.header_items()}
        # Behind a proxy, urllib names the proxy as the host and the service as the tunnel's end.
        tunnel, for_proxy = request._tunnel_host, {}
        if tunnel and "Proxy-Authorization" in headers:
            for_proxy["Proxy-Authorization"] = headers.pop("Proxy-Authorization")
        route = (request.type, request.host, tunnel)
        if route in self._open and _is_connection_dropped(self._open[route]):
            self._open.pop(route).close()
        if route not in self._open:
            self._open[route] = self._kinds[request.type](
                request.host, timeout=request.timeout
            )
            if tunnel:
                self._open[route].set_tunnel(tunnel, headers=for_proxy)
        try:
            self._open[route].request(
                request.get_method(), request.selector, headers=headers
            )
            reply = self._open[route].getresponse()
            content = io.BytesIO(reply.read())
        except (OSError, http.client.HTTPException):
            self._open.pop(route).close()
            raise
        whole = urllib.response.addinfourl(
            content, reply.headers, request.full_url, reply.status
        )
        whole.msg = reply.reason
        return whole

    https_open = http_open

    def close(self) -> None:
        """Close all connections."""
        while self._open:
            self._open.popitem()[1].close()


def _text(reply) -> str:
    return reply.read().decode(
        reply.headers.get_content_charset("utf-8"), errors="replace"
    )


def over_http(call: GetRequest) -> HttpReply:
    """The status and body of the reply, error statuses included; two nulls if none came.

    There is no retry, and the token is not passed on to the target of a redirect.
    """
    request = urllib.request.Request(call.url)
    for name, value in call.headers.items():
        request.add_unredirected_header(name, value)
    send = call.opener.open if call.opener else urllib.request.urlopen
    try:
        try:
            reply = send(request, timeout=call.timeout)
        except urllib.error.HTTPError as error:
            reply = error
        with reply:
            return reply.status, _text(reply)
    except (OSError, LookupError, http.client.HTTPException):
        return None, None


def from_recording(call: GetRequest) -> HttpReply:
    """The reply that was recorded for the call's request."""
    return call.recorded


def make_calls(
    transport: Callable[[GetRequest], HttpReply],
    token: str,
    timeout: float,
    batches: Iterable[pa.RecordBatch],
    connections: Callable[[], KeepAliveConnectionPool] = KeepAliveConnectionPool,
) -> Iterator[pa.RecordBatch]:
    """Call every row's `url`, and replace it by `fetched_at`, `http_status` and `body`.

    All calls of a task share its `connections`.
    """
    headers = {"Authorization": f"Bearer {token}", "Accept": "application/json"}
    inputs = ["url", "recorded_status", "recorded_body"]
    slices = (
        whole.slice(start, _CALLS_PER_BATCH)
        for whole in batches
        for start in range(0, whole.num_rows, _CALLS_PER_BATCH)
    )
    with closing(connections()) as kept:
        opener = urllib.request.build_opener(kept)
        for batch in slices:
            times, replies = [], []
            for url, status, body in zip(*(batch[name].to_pylist() for name in inputs)):
                times.append(datetime.now(timezone.utc))
                replies.append(
                    transport(GetRequest(url, headers, timeout, (status, body), opener))
                )
            statuses, bodies = zip(*replies)
            yield (
                batch.drop_columns(inputs)
                .append_column("fetched_at", pa.array(times, pa.timestamp("us", "UTC")))
                .append_column("http_status", pa.array(statuses, pa.int32()))
                .append_column("body", pa.array(bodies, pa.string()))
            )
