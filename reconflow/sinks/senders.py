"""Send outbox requests to a live storefront from Spark tasks."""

import heapq
import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from reconflow import files
from reconflow.session import pickle_module_by_value
from reconflow.sinks.outbox import RESPONSE_COLUMNS, RESPONSE_SCHEMA

pickle_module_by_value(__name__)

Send = Callable[[dict], tuple[int, str | Iterable[str]]]
_RESPONSES_PER_BATCH = 256


class LiveSender:
    """Calls ``send(request) -> (status_code, body)`` for each request, from ``connections`` tasks.

    A request is a dict of the outbox's columns. Its ``chunks`` iterator yields the ``document``
    incrementally, so a product of any size can be streamed. The body may likewise be an iterable
    of response pages. An exception counts as a failed attempt and does not affect other requests.

    Each response is immediately appended to a log in ``receipts_dir``, an absolute path or URI
    shared by all executors. There is one log per task and one directory per delivery. If a task or
    the whole run fails before the outbox commits its responses, the retry replays the logs instead
    of resending. An in-flight request can still be sent twice, so ``send`` should also forward
    ``request_key`` as an idempotency key.
    """

    def __init__(self, send: Send, receipts_dir: str, connections: int = 8) -> None:
        if connections < 1:
            raise ValueError(f"At least one connection is needed, not {connections}.")
        self._send = send
        self._receipts_dir = receipts_dir
        self._connections = connections

    def __call__(self, requests: DataFrame) -> DataFrame:
        sort_columns = ["request_key", *{"page"}.intersection(requests.columns)]
        partitioned_df = requests.drop("variants").repartition(
            self._connections, "request_key"
        )
        send_partition = partial(_send_partition, self._send, self._receipts_dir)
        return partitioned_df.sortWithinPartitions(sort_columns).mapInArrow(
            lambda batches: _to_record_batches(send_partition(batches)), RESPONSE_SCHEMA
        )

    def receipts(self, spark: SparkSession, delivery_id: str) -> DataFrame | None:
        """Return the responses logged for a delivery, or None if it never started sending."""
        delivery_dir = _get_delivery_dir(self._receipts_dir, delivery_id)
        task_dirs = files.list_dir(spark, delivery_dir)
        if not task_dirs:
            return None

        def read_receipts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for index in chain.from_iterable(
                batch["id"].to_pylist() for batch in batches
            ):
                yield from _to_record_batches(
                    _logged(*FileSystem.from_uri(f"{delivery_dir}/{task_dirs[index]}"))
                )

        return spark.range(len(task_dirs), numPartitions=len(task_dirs)).mapInArrow(
            read_receipts, RESPONSE_SCHEMA
        )


class _LazyRequest(dict):
    """A paginated request that concatenates its chunks only when ``document`` is accessed."""

    def __missing__(self, key: str) -> str:
        if key != "document":
            raise KeyError(key)
        return self.setdefault(key, "".join(self["chunks"]))


def _get_delivery_dir(receipts_dir: str, delivery_id: str) -> str:
    return f"{receipts_dir}/{delivery_id[:2]}/{delivery_id}"


def _send_partition(
    send: Send, receipts_dir: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Send a partition's requests, replaying any logged responses instead of resending.

    Requests and existing logs are both sorted by key, so neither has to be held in memory.
    """
    rows = (row for batch in batches for row in batch.to_pylist())
    if (first_row := next(rows, None)) is None:
        return
    delivery_dir = _get_delivery_dir(receipts_dir, first_row["delivery"])
    fs, task_dir = FileSystem.from_uri(
        f"{delivery_dir}/{TaskContext.get().partitionId()}"
    )
    fs.create_dir(task_dir)
    existing_receipts = _logged(fs, task_dir)
    receipt = next(existing_receipts, None)
    with fs.open_output_stream(f"{task_dir}/{uuid.uuid4().hex}") as log:
        for key, pages in groupby(chain([first_row], rows), itemgetter("request_key")):
            has_response = False
            while receipt and receipt[0] <= key:
                yield receipt
                has_response, receipt = receipt[0] == key, next(existing_receipts, None)
            for response in () if has_response else _send_request(send, pages):
                log.write(f"{json.dumps(response)}\n".encode())
                log.flush()
                yield response


def _send_request(send: Send, pages: Iterator[dict]) -> Iterator[list]:
    """Send one request and yield one ``RESPONSE_COLUMNS`` row per response page."""
    request = _LazyRequest(next(pages))
    attempt_key = [request["request_key"], request["attempt"]]
    status_code = None
    request["chunks"] = chain([request["document"]], map(itemgetter("document"), pages))
    if request.pop("page", None):
        del request["document"]
    try:
        status_code, body = send(request)
        response_pages = iter([body] if body is None or isinstance(body, str) else body)
        for page in chain([next(response_pages, None)], response_pages):
            yield [*attempt_key, status_code, page]
    except Exception as error:
        yield [*attempt_key, status_code, repr(error)]


def _logged(fs: FileSystem, task_dir: str) -> Iterator[list]:
    """Read the receipts from a task's logs in key order, skipping lines truncated by a crash."""

    def read_log(path: str) -> Iterator[list]:
        with fs.open_input_stream(path) as log:
            remainder = b""
            while block := log.read(1 << 20):
                *lines, remainder = (remainder + block).split(b"\n")
                for line in lines:
                    with suppress(ValueError):
                        yield json.loads(line)

    logs = fs.get_file_info(FileSelector(task_dir))
    return heapq.merge(*(read_log(log.path) for log in logs), key=itemgetter(0))


def _to_record_batches(responses: Iterator[list]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        zip(RESPONSE_COLUMNS, (pa.string(), pa.int32(), pa.int32(), pa.string()))
    )
    while rows := list(islice(responses, _RESPONSES_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)
