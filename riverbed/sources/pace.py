"""One pace for requests that many tasks send, in slices that a restart does not send again.

Time is cut into ticks, as many a second as requests are allowed. Requests are dealt into
lanes, and tick k belongs to lane k modulo the number of lanes; a request leaves only
within a tick of its own lane, and each tick serves one request. So no second has more
requests than allowed, however many tasks work, however late one starts and however often
a request is retried. Tasks need no contact, only clocks that agree; turn speculative
execution off for such a job, since two copies of a task would share their ticks.

``send_in_slices`` sends a planned run slice by slice. A slice's responses are published
together with the numbers of the requests they answer, so a run that stopped goes on with
the first slice that is not published.
"""

from __future__ import annotations

import datetime as dt
import sys
import time
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.batches import publish, read_published
from riverbed.operators.load import number_rows
from riverbed.sources.fetch import Transport

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SECOND = 1_000_000  # microseconds


class Timer:
    """The machine's clock, in microseconds since 1970."""

    def now(self) -> int:
        return time.time_ns() // 1000

    def sleep(self, microseconds: int) -> None:
        time.sleep(microseconds / SECOND)


class ReplayTimer(Timer):
    """A clock that only waiting moves, for answers that are already stored."""

    def __init__(self, start: int = 0):
        self.time = start

    def now(self) -> int:
        return self.time

    def sleep(self, microseconds: int) -> None:
        self.time += microseconds


def at_pace(transport: Transport, rate: int, lanes: int, timer: Timer) -> Transport:
    """The transport, held to ``rate`` requests a second over all ``lanes``; requests carry
    their ``lane``. A response without a time of its own gets the time it was sent."""
    last: dict[int, int] = {}
    begins = lambda tick: -(-tick * SECOND // rate)

    def send(request: dict, attempt: int) -> tuple:
        lane = int(request["lane"])
        while True:
            tick = max(-(-timer.now() * rate // SECOND), last.get(lane, -1) + 1)
            tick += (lane - tick) % lanes
            while (wait := begins(tick) - timer.now()) > 0:
                timer.sleep(wait)
            if timer.now() < begins(tick + 1):  # else the tick was missed
                break
        last[lane], sent = tick, timer.now()
        status, body, error, fetched_at = transport(request, attempt)
        return status, body, error, fetched_at or dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=sent)

    return send


def plan_sends(requests: DataFrame, rate: int, lanes: int, order: list[str]) -> DataFrame:
    """The requests with their number ``n`` from 0, their lane, and the second of the run they are planned for."""
    numbered = number_rows(requests, order, start=0, id_col="n")
    return numbered.withColumns({"lane": (F.col("n") % lanes).cast("int"), "send_second": F.floor(F.col("n") / rate).cast("long")})


def send_in_slices(spark: SparkSession, store: str, planned: DataFrame, send: Callable[[DataFrame], DataFrame], slice_requests: int) -> int:
    """Send all planned requests that no published slice of ``store`` has answered; returns how many slices it took.

    ``planned`` must be stored, so that a restart finds the same numbers. ``send`` turns
    requests into responses, which are written once, as they come."""
    answered = read_published(spark, store, "answered", "n long")
    number = F.floor(F.col("n") / slice_requests).cast("long")
    left = sorted(r[0] for r in planned.join(answered, "n", "left_anti").select(number).distinct().collect())
    for i in left:
        part = planned.where((F.col("n") >= i * slice_requests) & (F.col("n") < (i + 1) * slice_requests))
        publish(spark, store, {"responses": send(part), "answered": part.select("n")})
    return len(left)
