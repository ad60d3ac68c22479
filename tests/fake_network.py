"""A fake HTTP transport that returns canned responses and logs each request to a file."""

import json
import time
from pathlib import Path


class FakeNetwork:
    def __init__(
        self,
        folder: Path,
        responses: dict[str, tuple[int, str] | None],
        default=(404, ""),
    ):
        """Match each URL to the longest key it contains; a None response raises ConnectionError."""
        log_path = self._log = folder / "requests.jsonl"
        log_path.touch()

        def transport(url: str) -> tuple[int, str]:
            with log_path.open("a") as log_file:
                log_file.write(json.dumps([url, time.time()]) + "\n")
            match = max((key for key in responses if key in url), key=len, default=None)
            if (response := responses.get(match, default)) is None:
                raise ConnectionError(url)
            return response

        self.transport = transport

    @property
    def requests(self) -> list[tuple[str, float]]:
        return [tuple(json.loads(line)) for line in self._log.read_text().splitlines()]

    @property
    def urls(self) -> list[str]:
        return [url for url, _ in self.requests]
