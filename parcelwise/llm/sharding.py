"""Sharding by fixed virtual slots.

A record hashes into one of a few thousand virtual slots, for good.  A small, versioned table says
which shard holds each slot; rebalancing edits that table and moves whole slots, so records are
never hashed anew.  Only the per-slot totals (one row for each slot) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelwise.session import path_exists

N_SLOTS = 4096


def slot_of(*key: Column, n_slots: int = N_SLOTS) -> Column:
    """The virtual slot of a record; nulls in the key are allowed."""
    return F.pmod(F.xxhash64(*key), F.lit(n_slots)).cast("int")


def slot_totals(records: DataFrame) -> DataFrame:
    """Bytes and rows of each slot, from the columns ``virtual_slot`` and ``size``."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def even_map(n_shards: int, n_slots: int = N_SLOTS) -> list[int]:
    """The first version of a map: slots dealt in turn."""
    return [slot % n_shards for slot in range(n_slots)]


def rebalance(slot_map: list[int], slot_bytes: dict[int, int], n_shards: int) -> list[int]:
    """Edit a map so that shards hold nearly equal bytes, moving as few slots as it can.

    Each step moves, from the fullest shard to the emptiest, the slot that best halves their
    difference, and stops when no move brings them closer.  Shards may have been added.
    """
    shards: list[dict[int, int]] = [{} for _ in range(n_shards)]
    homeless = {}
    for slot, shard in enumerate(slot_map):
        (shards[shard] if shard < n_shards else homeless)[slot] = slot_bytes.get(slot, 0)
    loads = [sum(slots.values()) for slots in shards]
    for slot, size in sorted(homeless.items(), key=lambda x: -x[1]):
        emptiest = loads.index(min(loads))
        shards[emptiest][slot] = size
        loads[emptiest] += size
    while True:
        fullest, emptiest = loads.index(max(loads)), loads.index(min(loads))
        gap = loads[fullest] - loads[emptiest]
        movable = [(abs(gap - 2 * size), slot) for slot, size in shards[fullest].items() if 0 < size < gap]
        if not movable:
            break
        slot = min(movable)[1]
        size = shards[fullest].pop(slot)
        shards[emptiest][slot] = size
        loads[fullest] -= size
        loads[emptiest] += size
    return [shard for _, shard in sorted((slot, i) for i, slots in enumerate(shards) for slot in slots)]


def _numbered(spark: SparkSession, values: list[int], kind: str, name: str) -> DataFrame:
    """A table with one value for each virtual slot, from a single literal."""
    listed = F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")
    return spark.range(0, 1, 1, 1).select(F.posexplode(listed).alias("virtual_slot", name))


def store_map(spark: SparkSession, folder: str, version: int, slot_map: list[int]) -> None:
    """Add a version of the map to ``folder``; a version that is there already is left as it is."""
    path = f"{folder}/version={version}"
    if path_exists(spark, f"{path}/_SUCCESS"):
        raise ValueError(f"map version {version} exists: {path}")
    _numbered(spark, slot_map, "int", "shard").write.mode("overwrite").parquet(path)


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """A stored version of the map: one row for each slot."""
    return spark.read.parquet(f"{folder}/version={version}")


def latest_version(spark: SparkSession, folder: str) -> int | None:
    """The number of the map's last stored version, if there is one."""
    version = 0
    while path_exists(spark, f"{folder}/version={version}/_SUCCESS"):
        version += 1
    return version - 1 if version else None


def assign(records: DataFrame, slot_map: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``shard`` and ``position``, the record's place in its shard without gaps from 0.

    A slot's records follow those of the shard's lower slots, so numbering sorts each slot by
    itself and never a whole shard.  ``records`` needs ``virtual_slot``, ``doc_id`` and ``size``.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(totals, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_start")
    )
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "size")
    return (
        records.withColumn("_nth", F.row_number().over(within))
        .join(F.broadcast(starts), "virtual_slot")  # one row for each slot
        .withColumn("position", F.col("_start") + F.col("_nth") - 1)
        .drop("_start", "_nth")
    )


def shard_documents(documents: DataFrame, folder: str, n_shards: int, n_slots: int = N_SLOTS) -> DataFrame:
    """Deal documents into shards of nearly equal bytes.

    The latest version of the map in ``folder`` is edited by the bytes that the slots hold now, so few
    slots move, and stored as the next one.  Without any, version 0 deals the slots in turn.  A
    document's size is its text's UTF-8 bytes plus 1; a null text has none.  Repeated rows each get
    a place; other columns are not read, and an empty table gives an empty result.  Returns doc_id, size, text_crc32, virtual_slot, shard, position.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    records = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    ).withColumn("virtual_slot", slot_of(F.col("doc_id"), F.col("text_crc32"), n_slots=n_slots))
    totals = slot_totals(records)
    known = {r["virtual_slot"]: (r["bytes"], r["rows"]) for r in totals.collect()}
    version = latest_version(spark, folder)
    if version is None:
        version = 0
        store_map(spark, folder, version, even_map(n_shards, n_slots))
    old = [r["shard"] for r in load_map(spark, folder, version).orderBy("virtual_slot").collect()]
    if len(old) != n_slots:
        raise ValueError(f"the map in {folder} has {len(old)} slots, not {n_slots}")
    store_map(spark, folder, version + 1, rebalance(old, {slot: n for slot, (n, _) in known.items()}, n_shards))
    counted = _numbered(spark, [known.get(slot, (0, 0))[1] for slot in range(n_slots)], "bigint", "rows")
    return assign(records, load_map(spark, folder, version + 1), counted)
