"""Committed loads of a warehouse: list them, go back to one, expire old ones, read them in SQL."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.warehouse import Warehouse
from ..tables import SPECS

HISTORY_SCHEMA = ("load_no bigint, source string, table_name string, version string, table_version bigint, "
                  "committed_at timestamp")


@dataclass(frozen=True)
class Load:
    """A load that changed some table, with its number in commit order."""

    number: int
    load_id: str
    record: dict

    @property
    def tables(self) -> dict[str, str]:
        return _stored(self.record)


def _stored(record: dict) -> dict[str, str]:
    return {n: v for n, v in record["tables"].items() if n in SPECS}


def numbered_loads(wh: Warehouse) -> list[Load]:
    """Loads by number; those that left every table as it was, or went back to an earlier one, have none."""
    loads, before = [], {}
    for load_id in wh.load_ids():
        record = wh.load_record(load_id)
        if not record.get("restores") and _stored(record) != before:
            loads.append(Load(len(loads) + 1, load_id, record))
        before = _stored(record)
    return loads


def load_history(wh: Warehouse) -> DataFrame:
    """One row per committed load and table: its version, counted from 1, and its rows.

    Expired loads are not listed and keep their numbers. The driver handles the loads'
    records only; rows are counted by Spark, once per stored version.
    """
    listed, seen, kept, expired = [], {name: [] for name in SPECS}, {}, wh.expired_ids()
    for load in numbered_loads(wh):
        for name, version in sorted(load.tables.items()):
            if version not in seen[name]:
                seen[name].append(version)
            if load.load_id not in expired:
                kept[name, version] = None
                listed.append((load.number, load.record["source"], name, version, seen[name].index(version) + 1,
                               dt.datetime.fromisoformat(load.record["committed_at"])))
    loads = wh.spark.createDataFrame(listed, HISTORY_SCHEMA)
    counts = [wh.read(name, version).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), F.lit(version).alias("version"), "rows") for name, version in kept]
    if not counts:
        return loads.select("load_no", "source", "table_name", "table_version",
                            F.lit(0).cast("bigint").alias("rows"), "committed_at")
    return loads.join(reduce(DataFrame.unionByName, counts), ["table_name", "version"]).select(
        "load_no", "source", "table_name", "table_version", "rows", "committed_at")


def roll_back(wh: Warehouse, load_no: int) -> None:
    """Make the tables of load ``load_no``, as ``load_history`` numbers it, current again, all at once.

    A new commit names the old table versions, so no data is copied and the load
    that was current can be restored the same way. A number that is unknown or expired
    fails and changes nothing; going back to what is current changes nothing either.
    """
    found = {load.number: load for load in numbered_loads(wh) if load.load_id not in wh.expired_ids()}
    if load_no not in found:
        raise ValueError(f"load {load_no} was never committed, or is expired")
    load = found[load_no]
    if load.record["tables"] != wh.manifest():
        wh.commit(wh.next_load_id(), load.record["tables"], load.record["source"], restores=load.load_id)


def expire_loads(wh: Warehouse, keep: int = 2) -> list[str]:
    """Expire all but the ``keep`` newest loads and the current one, and delete what only they used.

    Loads leave the history before any data goes, so a stop never leaves a listed load
    without its data; running again then deletes the rest. Data written by other processes
    is not deleted: its folders and files are returned for their owner to remove.
    """
    if keep < 1:
        raise ValueError("at least one load must be kept")
    loads, current = numbered_loads(wh), wh.current_load()
    if not loads:
        return []
    now = [load.load_id for load in loads if load.tables == _stored(wh.load_record(current))][-1]
    staying = {now, *[load.load_id for load in loads[-keep:]]} - (wh.expired_ids() - {now})
    for load in loads:
        if load.load_id not in staying:
            wh.expire(load.load_id)
    return wh.remove_unused([current, *staying])


def create_views(wh: Warehouse) -> list[str]:
    """Name every current table as a temporary view, so that SQL text can query it."""
    names = sorted(wh.manifest())
    for name in names:
        wh.table(name).createOrReplaceTempView(name)
    return names
