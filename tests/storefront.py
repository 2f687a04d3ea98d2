"""A storefront made up for the tests. It runs inside tasks and records each request in a folder."""

from __future__ import annotations

import json
import time
import zlib
from collections.abc import Collection
from pathlib import Path

from reconflow.sinks import senders
from reconflow.sinks.outbox import Sender


class FakeStorefront:
    def __init__(self, folder: Path) -> None:
        self.folder = folder
        folder.mkdir()

    def sender(
        self,
        refuse: Collection[str] = (),
        time_out: Collection[str] = (),
        cut_off: Collection[str] = (),
    ) -> Sender:
        """Accepts every request, except those whose key contains one of the given texts."""
        folder = self.folder

        def send(request: dict) -> tuple[int, str]:
            key = request["request_key"]
            sent = json.loads("".join(request["chunks"]))
            number = zlib.crc32(key.encode())
            entry = {"key": key, "operation": request["operation"], **sent}
            (folder / f"{time.time_ns()}-{number}").write_text(json.dumps(entry))
            if any(text in key for text in time_out):
                raise TimeoutError(key)
            if any(text in key for text in refuse):
                return 422, '{"errors": "Refused."}'
            if any(text in key for text in cut_off):
                return 201, '{"order": {"id": 1'
            if request["operation"] == "order":
                return 201, json.dumps(
                    {"order": {"id": number, "name": f"#{key}", "created_at": "today"}}
                )
            variants = sent["product"].get("variants", [])
            for place, variant in enumerate(variants):
                variant.update(
                    id=number * 1000 + place,
                    product_id=number,
                    title=variant["option1"],
                )
                variant["Stock-Level"] = place
            pages = (
                variants[start : start + 250] for start in range(0, len(variants), 250)
            )
            return 200, (
                json.dumps({"product": sent["product"] | {"variants": p}})
                for p in pages
            )

        return senders.LiveSender(send, f"{folder}_receipts", connections=2)

    def received(self) -> list[dict]:
        """Every request so far, in order of arrival."""
        return [json.loads(path.read_text()) for path in sorted(self.folder.iterdir())]

    def keys(self) -> list[str]:
        return sorted(request["key"] for request in self.received())
