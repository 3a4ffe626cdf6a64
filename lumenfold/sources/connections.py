"""HTTP requests over persistent (keep-alive) connections."""

from base64 import b64encode
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from functools import cache
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from typing import NamedTuple
from urllib.parse import quote, unquote, urljoin, urlsplit
from urllib.request import getproxies, proxy_bypass

USER_AGENT = "lumenfold"

_CONNECTION_CLASSES = {"http": HTTPConnection, "https": HTTPSConnection}


class HttpResult(NamedTuple):
    """The result of an HTTP request. `status` is `None` if no response was received."""

    status: int | None
    location: str | None = None
    body: bytes | None = None


HttpGetter = Callable[[str], HttpResult]


class _Route(NamedTuple):
    """A connection, plus the URL prefix and headers that a proxy requires on each request."""

    connection: HTTPConnection
    prefix: str
    headers: dict[str, str]


def _resolve_route(scheme: str, authority: str, timeout: float) -> _Route:
    """Build a route to a host, either direct or through the proxy configured in the environment."""
    proxy_url = getproxies().get(scheme)
    if not proxy_url or proxy_bypass(authority):
        return _Route(_CONNECTION_CLASSES[scheme](authority, timeout=timeout), "", {})
    credentials, _, proxy_host = (
        proxy_url.rpartition("://")[2].rstrip("/").rpartition("@")
    )
    headers = (
        {
            "Proxy-Authorization": f"Basic {b64encode(unquote(credentials).encode()).decode()}"
        }
        if credentials
        else {}
    )
    connection = _CONNECTION_CLASSES[scheme](proxy_host, timeout=timeout)
    if scheme == "http":
        return _Route(connection, f"http://{authority}", headers)
    connection.set_tunnel(authority, headers=headers)
    return _Route(connection, "", {})


def _send_request(route: _Route, target: str, headers: Mapping[str, str]) -> HttpResult:
    """Send a GET request. Retry once if a reused connection drops, since servers may close idle ones at any time."""
    was_open = route.connection.sock is not None
    try:
        route.connection.request(
            "GET", route.prefix + target, headers={**headers, **route.headers}
        )
        response = route.connection.getresponse()
        return HttpResult(
            response.status, response.headers.get("Location"), response.read()
        )
    except (OSError, ValueError, HTTPException) as exc:
        route.connection.close()
        return (
            _send_request(route, target, headers)
            if was_open and isinstance(exc, ConnectionError)
            else HttpResult(None)
        )


@contextmanager
def http_session(
    timeout: float = 30.0, headers: Mapping[str, str] | None = None
) -> Iterator[HttpGetter]:
    """Yield a function that sends one GET request at a time, reusing one connection per host.

    Redirects are not followed. Only HTTP and HTTPS are allowed, since URLs come from input data.
    """
    request_headers = {"User-Agent": USER_AGENT} | {
        name.title(): value for name, value in (headers or {}).items()
    }

    @cache
    def get_route(scheme: str, authority: str) -> _Route:
        route = _resolve_route(scheme, authority, timeout)
        open_connections.enter_context(closing(route.connection))
        return route

    def get(url: str) -> HttpResult:
        try:
            scheme, authority, path, query, _ = urlsplit(
                quote(url, safe="%/:?#[]@!$&'()*+,;=")
            )
            if scheme not in _CONNECTION_CLASSES or not authority:
                return HttpResult(None)
            result = _send_request(
                get_route(scheme, authority),
                (path or "/") + (query and f"?{query}"),
                request_headers,
            )
            return result._replace(
                location=result.location and urljoin(url, result.location)
            )
        except (ValueError, HTTPException):
            return HttpResult(None)

    with ExitStack() as open_connections:
        yield get
