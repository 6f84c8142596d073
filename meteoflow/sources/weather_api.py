"""A minimal client for a current-weather HTTP endpoint.

`http_fetcher` builds the `fetch(lat, lon)` function the polling job calls
on the executors. It returns ``(status, body, error)``, never raises, and
keeps the API key out of every error text.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.parse
import urllib.request


def http_fetcher(api_key: str | None, url: str | None, timeout: float = 10.0, units: str = "metric"):
    """`fetch(lat, lon)` against a current-weather endpoint taking lat, lon, appid, units."""

    def fetch(lat: float, lon: float):
        if not url:
            return None, None, "no weather service configured"
        if not api_key:
            return None, None, "no API key configured"
        query = urllib.parse.urlencode({"lat": lat, "lon": lon, "appid": api_key, "units": units})
        try:
            with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as response:
                body = response.read().decode("utf-8")
                json.loads(body)
                return response.status, body, None
        except urllib.error.HTTPError as exc:
            return exc.code, None, f"Weather fetch failed: HTTP {exc.code}"
        except (urllib.error.URLError, TimeoutError, OSError) as exc:
            return None, None, f"Weather fetch failed: {type(exc).__name__}"
        except ValueError:
            return None, None, "Weather fetch failed: response is not JSON"

    return fetch
